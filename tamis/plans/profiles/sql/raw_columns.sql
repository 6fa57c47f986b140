SELECT 'ventes' AS table_name, column_name, column_type FROM (DESCRIBE ventes)
UNION ALL SELECT 'meteo', column_name, column_type FROM (DESCRIBE meteo)
UNION ALL SELECT 'menages', column_name, column_type FROM (DESCRIBE menages)
UNION ALL SELECT 'etudiants', column_name, column_type FROM (DESCRIBE etudiants)
UNION ALL SELECT 'clients_mobile', column_name, column_type FROM (DESCRIBE clients_mobile)
