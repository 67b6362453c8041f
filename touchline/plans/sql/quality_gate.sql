SELECT * FROM ${gated_checks over clean_raw}
