"""Warehouse models, each a pure function of its upstream tables.

raw -> staging -+-> dim_season
                +-> dim_team                     +-> fct_team_form
                +-> fct_match -> fct_team_match -+-> league_table
                                                 +-> h2h, home_advantage
"""
