-- The cleaning rules in order.
SELECT * FROM (
    VALUES (1, 'month'), (2, 'required'), (3, 'distance'), (4, 'fare'),
        (5, 'passengers'), (6, 'year'), (7, 'duration'), (8, 'speed')
) AS rules (rule_no, rule_name)
