-- Per export file: header as expected, and number of lines.
SELECT file,
       coalesce(max(CASE WHEN line_no = 1 THEN regexp_replace(value, '^\x{FEFF}', '') =
         'id,company,location,dates,job-title,summary,pros,cons,advice-to-mgmt,overall-ratings,work-balance-stars,culture-values-stars,carrer-opportunities-stars,comp-benefit-stars,senior-mangemnet-stars,helpful-count,link' END), false) AS header_ok,
       count(*) AS n_lines
FROM review_lines GROUP BY file
