SELECT
    *,
    list_filter([
        if(student_number BETWEEN 1000000 AND 9999999, NULL, 'student_number'),
        if(contains(full_name, ', '), NULL, 'full_name'),
        if(regexp_full_match(regexp_replace(netid, '[\s\v]', '', 'g'), '[A-Za-z]{3}[0-9]{5,}'), NULL, 'netid'),
        if(regexp_full_match(regexp_replace(email_address, '[\s\v]', '', 'g'), '[^@]+@[^@]+'), NULL, 'email_address'),
        if(section_id IS NOT NULL, NULL, 'section_id')
    ], lambda broken: broken IS NOT NULL) AS broken_rules
FROM roster
WHERE len(broken_rules) > 0
