SELECT * FROM ${fct_match over stored_and_landed}
