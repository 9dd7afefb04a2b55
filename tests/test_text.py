"""Tests for reading and writing edge and vertex lists as text files."""

import gzip
import random
import re

import pytest

from tests.networks import EDGE_LINES, LARGEST_ID, SMALLEST_ID, VERTEX_LINES
from tests.support import assert_rows_equal, create_df
from valence.sources import text
from valence.sources.archive import unpack
from valence.sources.tables import read_graph, table_path


def _write_lines(path, lines, ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_edge_lines_are_loaded_or_quarantined(spark, tmp_path):
    name = "first crawl+%20.txt"
    edges_df = text.load_edges(
        spark, _write_lines(tmp_path / name, EDGE_LINES), str(tmp_path)
    )

    assert_rows_equal(
        edges_df, [edge for edge in EDGE_LINES.values() if isinstance(edge, tuple)]
    )
    assert_rows_equal(
        spark.read.parquet(table_path(str(tmp_path), "rejected_edge_lines")),
        [
            (name, *case)
            for case in EDGE_LINES.items()
            if case[1] in ("bad_id", "too_few_tokens")
        ],
    )


def _reference_parse_line(line):
    """Parse a non-comment line into ``(src, dst, is_friend, reason)``."""
    tokens = re.split("[ \t,]", line)
    if not any(tokens[2:]):
        return None, None, None, "too_few_tokens"
    ids = [int(token) for token in tokens[:2] if re.fullmatch("[+-]?[0-9]+", token)]
    if len(ids) < 2 or min(ids) < SMALLEST_ID or max(ids) > LARGEST_ID:
        return None, None, None, "bad_id"
    return *ids, tokens[2] == "+1", None


def test_parser_matches_reference_on_random_lines(spark):
    # Build synthetic lines from tokens and separators that cover the format's edge cases.
    rng = random.Random(4)
    tokens = ["7", "+1", "-1"] * 4 + [
        "",
        "",
        "+",
        "x",
        "é",
        "1\u2028",
        "9" * 18,
        "9" * 19,
    ]
    separators = [" ", "\t", ",", ""]
    lines = [
        "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(rng.randrange(7))
        )
        for _ in range(5_000)
    ]
    parsed_df = text.parse_edge_lines(
        create_df(spark, [(line,) for line in lines], "line string")
    )
    expected = [(line, *_reference_parse_line(line)) for line in lines]

    valid_df = text.filter_valid_edges(parsed_df).select(
        "line", "src", "dst", "is_friend"
    )
    assert_rows_equal(valid_df, [row[:-1] for row in expected if not row[-1]])
    rejected_df = text.filter_rejected_lines(parsed_df).select("line", "reason")
    assert_rows_equal(rejected_df, [(row[0], row[-1]) for row in expected if row[-1]])


def test_vertex_lines_are_loaded_or_quarantined(spark, tmp_path):
    ids_df = text.load_vertices(
        spark, _write_lines(tmp_path / "ids", VERTEX_LINES), str(tmp_path)
    )

    assert_rows_equal(
        ids_df, [(vertex,) for vertex in VERTEX_LINES.values() if vertex is not None]
    )
    assert_rows_equal(
        spark.read.parquet(table_path(str(tmp_path), "rejected_vertex_lines")),
        [
            ("ids", line, "bad_id")
            for line, vertex in VERTEX_LINES.items()
            if vertex is None
        ],
    )


@pytest.mark.parametrize(
    ("load", "good", "bad"),
    [(text.load_edges, "1 2 +1", "1, 2, +1"), (text.load_vertices, "7", " 7")],
)
def test_strict_load_error_includes_malformed_line(spark, tmp_path, load, good, bad):
    assert load(spark, _write_lines(tmp_path / "good", [good])).count() == 1
    with pytest.raises(text.MalformedLineError) as exc_info:
        load(spark, _write_lines(tmp_path / "mixed", [good, bad]))
    assert str(exc_info.value) == f"bad_id in mixed: {bad!r}"


def test_loads_directory_with_mixed_line_endings_and_compression(spark, tmp_path):
    _write_lines(
        tmp_path / "nested" / "windows.txt", ["% header", "1 2 +1"], ending="\r\n"
    )
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"3,4,-1"))
    assert_rows_equal(
        text.load_edges(spark, str(tmp_path)), [(1, 2, True), (3, 4, False)]
    )


def test_unpacking_restores_every_archived_line(spark):
    # Synthetic file names that Spark would hide, escape or read as null, each with edge-case lines.
    names = ["_x", "a b%2F+:*.gz", "__HIVE_DEFAULT_PARTITION__"]
    lines = [(name, line) for name in names for line in ["1 2 +1", "", " ", "\x00"]]
    lines += [
        (name, "\ufeff" * bom_count + "1 2 +1")
        for name in names
        for bom_count in (1, 1, 2)
    ]
    path = unpack(create_df(spark, lines, "file_name string, line string"))
    assert_rows_equal(text.with_file_name(text.read_lines(spark, path)), lines)


@pytest.mark.parametrize(
    "lines", [["\ufeff7", "8"], ["8", "\ufeff7"], ["\ufeff7"] * 2 + ["8"]]
)
def test_archived_line_with_bom_is_rejected_regardless_of_position(
    spark, tmp_path, lines
):
    path = unpack(
        create_df(spark, [(line,) for line in lines], "line string").coalesce(1)
    )
    assert_rows_equal(text.load_vertices(spark, path, str(tmp_path)), [(8,)])


def test_graph_export_round_trips(spark, data_dirs, small_graph, tmp_path):
    graph = read_graph(spark, data_dirs["awkward"])
    text.export_graph(small_graph, str(tmp_path))
    paths = text.export_graph(graph, str(tmp_path))
    loaded_graph = text.load_graph(spark, paths["vertices"], paths["edges"])

    assert_rows_equal(loaded_graph.listing, graph.vertices)
    assert_rows_equal(loaded_graph.edges, graph.edges)
