-- The streamed clean table ends equal to the batch clean options.
SELECT * FROM {{clean_options}}
