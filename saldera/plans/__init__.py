"""Multi-step workflows: the build with quality gates, the end-to-end pipeline, and monthly backfills."""
