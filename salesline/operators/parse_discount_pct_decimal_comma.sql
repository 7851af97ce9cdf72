-- needs: staging_input, white_space
SELECT discount_pct_raw,
  CASE
    WHEN contains(t, '%') THEN
      CASE WHEN regexp_full_match(pct_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(try_cast(pct_text AS DECIMAL(28, 9)) * 0.01::DECIMAL(3, 2) AS DECIMAL(18, 9)) END
    ELSE
      CASE WHEN regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN try_cast(replace(t, ',', '.') AS DECIMAL(18, 9)) END
  END AS discount_pct
FROM (
  SELECT discount_pct_raw, t, regexp_replace(replace(t, ',', '.'), '[^0-9.-]', '', 'g') AS pct_text
  FROM (SELECT discount_pct AS discount_pct_raw, trim(discount_pct, chars) AS t FROM staging_input, white_space)
)
