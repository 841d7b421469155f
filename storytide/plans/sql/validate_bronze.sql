-- uses: checked_rows
SELECT bronze_id, poll_id, entity_type, entity_id, reasons FROM checked_rows WHERE reasons <> ''
