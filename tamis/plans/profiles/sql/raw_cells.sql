SELECT 'ventes' AS table_name, *
FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM ventes) ON * INTO NAME column_name VALUE value)
UNION ALL SELECT 'meteo', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM meteo) ON *)
UNION ALL SELECT 'menages', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM menages) ON *)
UNION ALL SELECT 'etudiants', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM etudiants) ON *)
UNION ALL SELECT 'clients_mobile', *
FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM clients_mobile) ON *)
