-- Each uploaded file's checksum against the declared one.
SELECT file_id, upload_file, sha256(coalesce(content, '')) AS sha256,
       CASE WHEN coalesce(trim(declared_sha256, E' \t\n\r'), '') = '' THEN 'unverified'
            WHEN lower(trim(declared_sha256, E' \t\n\r')) = sha256(coalesce(content, '')) THEN 'verified'
            ELSE 'mismatch' END AS status
FROM upload_files
