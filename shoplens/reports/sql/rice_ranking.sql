-- uses: initiative_sizing
WITH odds (initiative, confidence, effort) AS (
    VALUES ('size_guide', 0.9, 3), ('logistics', 0.9, 7), ('loyalty', 1.0, 5), ('win_back', 0.8, 3),
           ('fewer_vouchers', 1.0, 2), ('cross_sell', 0.7, 4), ('landing_pages', 0.5, 6),
           ('drop_slow_products', 0.8, 2), ('instalments', 0.5, 2), ('delivery_target', 0.9, 8)
), scaled AS (
    SELECT initiative, measure,
           coalesce(1 + 9 * (x - min(x) OVER m) / nullif(max(x) OVER m - min(x) OVER m, 0), 5)
           AS score
    FROM initiative_sizing UNPIVOT (x FOR measure IN (reach, impact))
    WINDOW m AS (PARTITION BY measure)
), scored AS (
    SELECT initiative,
           round_even(round(10 * max(score) FILTER (measure = 'reach'), 7), 0) / 10 AS reach_score,
           round_even(round(10 * max(score) FILTER (measure = 'impact'), 7), 0) / 10 AS impact_score
    FROM scaled
    GROUP BY initiative
)
SELECT scored.*, confidence::DOUBLE AS confidence, effort,
       round_even(round(100 * reach_score * impact_score * confidence / effort, 7), 0) / 100
       AS rice,
       (row_number() OVER (ORDER BY rice DESC, initiative))::INT AS priority
FROM scored JOIN odds USING (initiative)
