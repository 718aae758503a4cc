"""Customer and supplier data derived from the journal: master data, entity resolution and activity metrics."""
