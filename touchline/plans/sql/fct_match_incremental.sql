WITH new_raw AS ${slice_replace}, source AS ${merge_source}
SELECT * FROM ${fct_match} ANTI JOIN source USING (match_key)
UNION ALL
SELECT * FROM source
