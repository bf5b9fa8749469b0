-- The objects a run processes with no name given: the default object input.xlsx.
SELECT object_name, bucket, size_bytes, content FROM workbook_objects WHERE object_name = 'input.xlsx'
