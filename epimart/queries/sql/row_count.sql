-- The rows of each staging table.
SELECT table_name, n_rows FROM ${table_inventory}
