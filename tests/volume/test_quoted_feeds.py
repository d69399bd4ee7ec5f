"""Quoted lines are parsed once, regardless of how often their records are read."""

from itertools import product

from labtally.sources import feeds
from labtally.sources.feeds import USER_FEED, Dialect, read_feed
from tests.comparison import assert_tables_equal, rows_of
from tests.made_up import create_df


def test_quoted_feed_is_not_reparsed_downstream(spark, tmp_path, capsys):
    # Synthetic user records, including one with an extra field.
    lines = ["\t".join(USER_FEED.columns), '"1"\t"A ""B"""\t\t', "2\tC\t\t\tsurplus"]
    (tmp_path / "users.tsv").write_text("\n".join(lines))
    parsed_feed = read_feed(
        spark, str(tmp_path), USER_FEED, dialect=Dialect(quoted=True)
    )
    parsed_feed.values.explain("formatted")
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert rows_of(parsed_feed.values) == [("1", 'A "B"', None, None)]
    assert rows_of(parsed_feed.rejects.select("line", "reason")) == [
        (lines[2], "extra_fields")
    ]


def test_fast_path_split_matches_general_split_on_all_short_lines(spark):
    # Synthetic input that includes malformed lines.
    rows = [
        ("".join(chars),)
        for length in range(8)
        for chars in product('é"\t,', repeat=length)
    ]
    lines_df = create_df(spark, "line string", rows)
    expected = lines_df.withColumn("fields", feeds.split_fields("line", quoted=True))
    assert_tables_equal(feeds.with_split_fields(lines_df, quoted=True), expected)
