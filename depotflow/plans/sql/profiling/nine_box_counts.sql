SELECT coalesce(abc_class, 'All') AS abc_class,
       count(*) FILTER (xyz_class = 'X') AS x_skus,
       count(*) FILTER (xyz_class = 'Y') AS y_skus,
       count(*) FILTER (xyz_class = 'Z') AS z_skus,
       count(*) AS all_skus
FROM {sku_profiling_job} profile
WHERE profile.abc_class IS NOT NULL
GROUP BY ROLLUP (profile.abc_class)
