SELECT * FROM ${league_table over stored_and_landed}
