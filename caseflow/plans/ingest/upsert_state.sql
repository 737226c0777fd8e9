SELECT * FROM {{upserted_archive}}
