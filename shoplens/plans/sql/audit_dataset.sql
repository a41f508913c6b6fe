-- uses: table_overview, key_integrity_audit, business_rule_audit, chronology_audit
SELECT 'duplicate_rows' AS section, table_name AS subject, duplicate_rows AS findings
FROM table_overview
WHERE table_name <> 'TOTAL'
UNION ALL
SELECT 'missing_values', table_name || '.' || column_name, null_count
FROM column_profile
WHERE null_count > 0
UNION ALL
SELECT check_type || '_key', table_name || '.' || column_name,
       if(check_type = 'primary', bad_rows, bad_keys)
FROM key_integrity_audit
UNION ALL
SELECT 'business_rule', rule_name, violations FROM business_rule_audit
UNION ALL
SELECT 'chronology', step, out_of_order FROM chronology_audit
