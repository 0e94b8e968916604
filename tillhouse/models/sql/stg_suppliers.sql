SELECT * RENAME (id AS supplier_id, name AS supplier_name) FROM raw_suppliers
