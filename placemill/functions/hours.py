"""Parse opening hours from a page's visible text, such as 'Пн–Пт 09:00–18:00, Сб 10:00–16:00'.

A clause is a list of days and day ranges followed by time ranges or an always-open or closed
keyword. Each weekday uses the first clause that includes it. If the page's first clause lists no
days, it is the default for all unlisted days; later clauses without days are ignored as unrelated.

A range that ends at or before its start continues into the next day, wrapping from Sunday to
Monday. Ranges may be unordered, adjacent or overlapping; overlapping minutes are counted once.
Rows whose clauses give no opening hours on any day are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.functions.selectors import Field, mentions, visible_text
from placemill.functions.text import any_word_pattern, sql_string
from placemill.settings import Site

_DASH = "[—–-]"
_TIME_PATTERN = "(?<![0-9:])(?:(?:[01]?[0-9]|2[0-3]):[0-5][0-9]|24:00)"
_MINUTES_PER_DAY = 24 * 60
_EMPTY_INTERVALS_SQL = "CAST(array() AS ARRAY<STRUCT<opens: INT, closes: INT>>)"


def hours_clauses(site: Site) -> Field:
    """Extract a page's clauses in order, or null if none contains opening times.

    A clause may span multiple elements.
    """
    day = rf"\b{any_word_pattern(site.weekday_words)}\b\.?"
    day_list = rf"{day}(?:(?:\s*+(?:,|{_DASH}|\p{{L}})\s*+|\h++){day})*+"
    connector = f"(?:{_connector_word_pattern(site)})?"
    time_range = _time_range_pattern(site)
    day_prefix = rf"{day_list}[\s:;—–-]*+{connector}"
    open_hours = rf"{time_range}(?:,?\s*+{connector * 2}{time_range})*+|{any_word_pattern(site.always_open_words)}"
    clause = rf"(?:{day_prefix})?(?:{open_hours})|{day_prefix}{any_word_pattern(site.closed_words)}"
    # Consume a whole day list even if it starts no clause, so long lists are scanned only once.
    pattern = F.lit(f"(?iU)({clause})|{day_list}")

    def extract_clauses(texts: Column) -> Column:
        text = F.array_join(texts, ";")
        clauses = F.array_remove(F.regexp_extract_all(text, pattern, 1), "")
        return F.when(text.rlike(f"(?iU){open_hours}"), clauses)

    keywords = ":", *site.weekday_words, *site.always_open_words, *site.closed_words
    return visible_text(mentions(*keywords)).all_texts().then(extract_clauses)


def with_weekly_summary(df: DataFrame, clauses_col: str, site: Site) -> DataFrame:
    """Replace an `hours_clauses` column with open_days, opens_minute, closes_minute, weekly_hours.

    Days are numbered from Monday = 1, as in '1,3,5'. The minute columns hold the week's earliest
    opening and latest closing times, measured from midnight on the day the shift starts.
    """
    return _with_shifts(df, clauses_col, site).selectExpr(
        *(name for name in df.columns if name != clauses_col),
        "array_join(filter(sequence(1, 7), day -> size(week[day - 1]) > 0), ',') AS open_days",
        "array_min(flatten(week).opens) AS opens_minute",
        "array_max(transform(flatten(week), s -> s.opens + s.minutes)) AS closes_minute",
        f"{weekly_hours_sql(_timetable_sql('week'))} AS weekly_hours",
    )


def with_timetable(df: DataFrame, clauses_col: str, site: Site) -> DataFrame:
    """Replace an `hours_clauses` column with `timetable`: daily opening intervals, Monday first.

    Each day is a sorted list of (opens, closes) intervals in minutes from 0 to 1440. Overlapping
    and adjacent intervals are merged, so equivalent hours produce equal timetables.
    """
    other_cols = (name for name in df.columns if name != clauses_col)
    return _with_shifts(df, clauses_col, site).selectExpr(
        *other_cols, f"{_timetable_sql('week')} timetable"
    )


def weekly_hours_sql(timetable: str) -> str:
    """Build SQL that sums a timetable's opening hours over the week."""
    return f"aggregate(flatten({timetable}), 0L, (n, span) -> n + span.closes - span.opens) / 60"


def _connector_word_pattern(site: Site) -> str:
    """Build a regex for a connector word within a clause, such as 'с', 'до' or 'и'.

    Weekday names are excluded because they start the next clause.
    """
    return rf"(?!{any_word_pattern(site.weekday_words)}\b)\p{{L}}{{1,2}}\s++"


def _time_range_pattern(site: Site) -> str:
    return rf"{_TIME_PATTERN}\s*+(?:{_DASH}\s*+|{_connector_word_pattern(site)}){_TIME_PATTERN}"


def _timetable_sql(week: str) -> str:
    """Build SQL that splits a week's shifts at midnight and merges each day's intervals."""
    shift_end = "s.opens + s.minutes"
    same_day = f"""transform(
        {week}[today], s -> struct(s.opens opens, least({shift_end}, {_MINUTES_PER_DAY}) closes))"""
    overnight = f"""transform(
        filter({week}[pmod(today - 1, 7)], s -> {shift_end} > {_MINUTES_PER_DAY}),
        s -> struct(0 opens, {shift_end} - {_MINUTES_PER_DAY} closes))"""
    last_interval = "try_element_at(merged, -1)"
    extended_intervals = f"""array_append(
        slice(merged, 1, size(merged) - 1),
        struct({last_interval}.opens opens, greatest({last_interval}.closes, span.closes) closes))"""
    return f"""transform(sequence(0, 6), today -> aggregate(
        sort_array(concat({overnight}, {same_day})),
        {_EMPTY_INTERVALS_SQL},
        (merged, span) ->
            if(span.opens <= {last_interval}.closes, {extended_intervals}, array_append(merged, span))))"""


def _with_shifts(df: DataFrame, clauses_col: str, site: Site) -> DataFrame:
    """Add a `week` column with each day's parsed (opens, minutes) shifts, Monday first."""
    weekday_names = (
        f"array({', '.join(sql_string(word.lower()) for word in site.weekday_words)})"
    )
    day_pattern = (
        rf"\b{any_word_pattern(word.lower() for word in site.weekday_words)}\b"
    )

    def extract_all_sql(text: str, pattern: str) -> str:
        return f"regexp_extract_all({text}, {sql_string(f'(?iU){pattern}')}, 0)"

    day_ranges = f"""transform(
        {extract_all_sql("lower(clause)", rf"{day_pattern}(?:\.?\s*{_DASH}\s*{day_pattern})?")},
        named -> transform({extract_all_sql("named", day_pattern)}, name -> array_position({weekday_names}, name)))"""
    always_open = sql_string(f"(?iU){any_word_pattern(site.always_open_words)}")
    shifts = f"""transform(
        transform(
            {extract_all_sql(f"regexp_replace(clause, {always_open}, ' 0:00-24:00')", _time_range_pattern(site))},
            times -> CAST({extract_all_sql("times", "[0-9]+")} AS ARRAY<INT>)),
        t -> struct(
            t[0] * 60 + t[1] AS opens,
            pmod((t[2] - t[0]) * 60 + t[3] - t[1] - 1, {_MINUTES_PER_DAY}) + 1 AS minutes))"""
    includes_day = "exists(rule.days, r -> pmod(day - r[0], 7) <= pmod(element_at(r, -1) - r[0], 7))"
    default_shifts = "if(size(rules[0].days) = 0, rules[0].shifts, array())"
    day_shifts = f"coalesce(get(filter(rules, rule -> {includes_day}), 0).shifts, {default_shifts})"
    rules = f"transform({clauses_col}, clause -> struct({day_ranges} days, {shifts} shifts)) AS rules"
    # Drop rows with explode, since a filter would be pushed down and parse the clauses again.
    weeks = f"array(transform(sequence(1, 7), day -> {day_shifts}))"
    non_empty_week = (
        f"explode(filter({weeks}, days -> size(flatten(days)) > 0)) AS week"
    )
    return df.selectExpr("*", rules).selectExpr("*", non_empty_week)
