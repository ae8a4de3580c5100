SELECT strip_accents(lower(regexp_replace(customer_city, '^\p{Zs}+|\p{Zs}+$', '', 'g'))) AS city,
       upper(customer_state) AS state,
       count(DISTINCT customer_city) AS spellings,
       count(*) AS customers
FROM customers GROUP BY ALL
