"""Operators for events with two participants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from touchline.functions.columns import unpivot


def unpivot_mirrored(
    events: DataFrame, shared: Sequence[str], mirrored: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot each event into two rows, one from each participant's perspective, in a single scan.

    `mirrored` maps each output column to its expressions for the first and second participant.
    """
    side_exprs = (
        {name: exprs[side] for name, exprs in mirrored.items()} for side in (0, 1)
    )
    return events.selectExpr(*shared, unpivot(side_exprs))


def unpivot_participants(
    events: DataFrame,
    participant_cols: Sequence[str],
    output_col: str,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `participant_cols` into `output_col`, one row per event and participant. Duplicates are kept."""
    return events.selectExpr(
        *shared, f"explode(array({', '.join(participant_cols)})) AS {output_col}"
    )
