-- Heart-rate zone of each stored split (edges 136, 152, 167, 182 bpm).
SELECT DISTINCT CAST(activity_id AS BIGINT) AS activity_id,
       CAST(split_index AS INTEGER) AS split_index, average_hr,
       CASE WHEN average_hr = 0 THEN NULL
            WHEN average_hr < 136 THEN 1 WHEN average_hr < 152 THEN 2
            WHEN average_hr < 167 THEN 3 WHEN average_hr < 182 THEN 4 ELSE 5 END AS hr_zone
FROM activity_splits
