"""SQL expression helpers for league points and result codes."""

WIN_POINTS = 3
DRAW_POINTS = 1


def match_points(result_code: str, winning_code: str) -> str:
    """Return SQL for the points earned by the side that wins on `winning_code`. Unknown codes yield 0."""
    return (
        f"CASE {result_code} WHEN '{winning_code}' THEN {WIN_POINTS} "
        f"WHEN 'D' THEN {DRAW_POINTS} ELSE 0 END"
    )


def result_label(points: str) -> str:
    """Return SQL that maps a team's match points to `W`, `D` or `L`."""
    return f"CASE {points} WHEN {WIN_POINTS} THEN 'W' WHEN {DRAW_POINTS} THEN 'D' ELSE 'L' END"


def result_of_score(home_goals: str, away_goals: str) -> str:
    """Return SQL that derives the result code from a score, or null if either goal count is null."""
    return (
        f"CASE WHEN {home_goals} > {away_goals} THEN 'H' WHEN {home_goals} = {away_goals} THEN 'D' "
        f"WHEN {home_goals} < {away_goals} THEN 'A' END"
    )
