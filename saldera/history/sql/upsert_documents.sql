FROM ${sent_lines}
QUALIFY source_export = max(source_export) OVER (PARTITION BY document_number)
