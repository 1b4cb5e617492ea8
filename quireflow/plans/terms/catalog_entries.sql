SELECT file_name, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
FROM (SELECT file_name, json_extract(TRY_CAST(body AS JSON), '$[*]') AS entries FROM catalog_files)
