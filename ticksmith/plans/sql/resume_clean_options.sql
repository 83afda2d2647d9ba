-- A finished resumable run stores exactly the batch clean options.
SELECT * FROM {{clean_options}}
