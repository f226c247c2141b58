SELECT recording_id, filename, machine_condition,
       CASE WHEN regexp_matches(stem, '^NORMAL|^[0-9]+$') THEN 'normal'
            WHEN regexp_matches(stem, 'IR|OR|BALL|INNER|OUTER') THEN 'fault'
            ELSE 'normal' END AS store_label,
       CASE WHEN regexp_matches(stem, '^NORMAL|^[0-9]+$') THEN 'normal'
            WHEN regexp_matches(stem, 'IR|OR|B') THEN 'fault'
            ELSE 'normal' END AS dataset_label,
       store_label = machine_condition AS store_right,
       dataset_label = machine_condition AS dataset_right
FROM (SELECT *, upper(regexp_replace(filename, '\.[^.]*$', '')) AS stem FROM recording_catalog)
