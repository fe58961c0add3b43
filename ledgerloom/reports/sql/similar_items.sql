WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS size
    FROM (SELECT DISTINCT inv_mast_uid AS uid,
                 unnest(regexp_split_to_array(
                     translate(item_desc, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[' || ${white_space} || ']')) AS word
          FROM inv_mast)
    WHERE word <> ''
)
SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b ON a.word = b.word AND a.uid < b.uid
GROUP BY a.uid, b.uid, a.size, b.size HAVING similarity >= 0.8
