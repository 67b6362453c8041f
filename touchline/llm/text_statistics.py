"""Text quality statistics, computed with native Spark expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WORD_PATTERN, unique_column_name, text_or_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full `text`, replacing existing columns of the same names.

    - `n_words`, `n_distinct_words` and `word_chars` (total code points in all words).
    - `n_symbols`, `n_capitals` and `n_digits`: `SYMBOL_PATTERN` matches, uppercase letters and digits 0-9.
    - `n_lines`: lines containing a word. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in any trigram that occurs more than once in the text.

    All counts are zero for a null or empty text.
    """
    text = text_or_empty()
    words_col, lines_col, trigrams_col = (
        unique_column_name(docs, name) for name in ("words", "lines", "windows")
    )
    split_docs = docs.withColumns(
        {
            words_col: words(text),
            lines_col: F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col(trigrams_col)),
        "n_lines": F.size(lines_col),
        "n_distinct_words": F.size(F.array_distinct(words_col)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    # Use a generator to evaluate the counts once; the optimizer would copy plain expressions into every filter on them.
    counts_generator = F.inline(
        F.array(
            F.struct(
                *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
            )
        )
    )
    docs_with_counts = (
        split_docs.withColumn(trigrams_col, _sorted_trigrams(F.col(words_col)))
        .drop(*count_exprs)
        .select("*", counts_generator)
    )
    return docs_with_counts.drop(words_col, lines_col, trigrams_col)


def _sorted_trigrams(word_array: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent.

    The text's last two trigrams are padded with nulls, so they never match another trigram.
    """
    n_words = F.size(word_array)
    shifted_words = (
        F.slice(word_array, 2, n_words).alias("second"),
        F.slice(word_array, 3, n_words).alias("third"),
    )
    return F.sort_array(
        F.arrays_zip(
            word_array.alias("first"),
            *shifted_words,
            F.sequence(F.lit(1), n_words).alias("at")
        )
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        suffix_matches = (trigram.third == previous.third) & (
            trigram.second == previous.second
        )
        return F.when(
            suffix_matches & (trigram["first"] == previous["first"]),
            F.array(previous.at, trigram.at),
        )

    starts = F.array_distinct(
        F.flatten(F.array_compact(F.transform(trigrams, get_duplicate_positions)))
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )
