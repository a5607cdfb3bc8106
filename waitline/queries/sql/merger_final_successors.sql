WITH RECURSIVE walks AS (
    SELECT old_code, successor_code AS reached, [old_code] AS visited, effective_date AS completed_on FROM provider_mergers
    UNION ALL
    SELECT w.old_code, m.successor_code, list_append(visited, m.old_code), greatest(completed_on, m.effective_date)
    FROM walks w JOIN provider_mergers m ON m.old_code = w.reached WHERE NOT list_contains(visited, m.old_code)
), ended AS (SELECT * FROM walks WHERE reached NOT IN (SELECT old_code FROM provider_mergers))
SELECT old_code, if(reached IS NULL, 'loop', 'resolved') AS status, reached AS final_code, len(visited)::INT AS hops, completed_on
FROM provider_mergers LEFT JOIN ended USING (old_code)
