-- The landed text files with their size in bytes.
SELECT file_name, strlen(body) AS size_bytes, modified_at
FROM landing_files
