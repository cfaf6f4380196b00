"""Test CSV ingestion, the model registry and upsert tables. File contents are synthetic."""

import pytest

from staylens.sources import files
from staylens.sources.delimited import ingest_catalog, read_catalog, read_labelled_texts
from staylens.sources.registry import ModelNotFound
from staylens.sources.upserts import UpsertTable, build_pushdown_filter
from tests.support import to_sorted_tuples

EDGE_CASE_TEXTS = (
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    '","',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "caf\xe9 \x85\x92",
    "#hash",
    " N/A",
    "x" * 40_000,
    "\x00nul",
    "\n",
)


def quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"'


def test_csv_ingest_round_trips_text_and_overwrites_previous_output(spark, tmp_path):
    lines = [" line_no, description, hotel_code"]
    lines += [
        f"{number},{quote_csv_field(text)},{number}"
        for number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    lines += ['100,"N/A",', '101,"",x', "102,nan,NULL"]
    (tmp_path / "new.csv").write_bytes("\n".join(lines).encode("latin-1"))
    (tmp_path / "old.csv").write_text("line_no\n999\n")
    ingest_catalog(spark, str(tmp_path / "old.csv"), str(tmp_path / "deep/table"))
    ingested = ingest_catalog(
        spark, str(tmp_path / "new.csv"), str(tmp_path / "deep/table")
    )
    expected = [(number, text, number) for number, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [(number, None, None) for number in (100, 101, 102)]
    assert (
        to_sorted_tuples(ingested.select("line_no", "description", "hotel_code"))
        == expected
    )


def test_supplier_headers_are_mapped_and_rows_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"countyName, HotelCode, Map\r\nX,5,1|2\r\nY,4,\r\n"
    )
    (tmp_path / "b.csv").write_bytes(
        b"countyName, HotelCode, Map\r\n" + b"Z,3,5|6\r\n" * 9
    )
    rows = to_sorted_tuples(
        read_catalog(spark, str(tmp_path), "csv").select(
            "line_no", "hotel_code", "map_coords"
        )
    )
    assert (
        rows[:3] == [(1, 5, "1|2"), (2, 4, None), (3, 3, "5|6")] and rows[-1][0] == 11
    )


def test_reads_labelled_texts_from_csv(spark, tmp_path):
    (tmp_path / "texts.csv").write_text(
        'text,label\n"cheap, café",2\nposh,\n', encoding="utf-8"
    )
    texts = read_labelled_texts(spark, str(tmp_path), "csv")
    assert to_sorted_tuples(texts) == [(1, "cheap, café", 2), (2, "posh", None)]


def test_registry_versions_runs_and_hides_incomplete_ones(spark, registry):
    def make_save_fn(value):
        return lambda session, folder: files.write_json(
            session, f"{folder}/model.json", value
        )

    def fail_to_save(session, folder):
        raise OSError("made-up failure")

    assert (
        registry.register("m", make_save_fn("first"), {"size": 1}, {"score": 0.5}) == 1
    )
    with pytest.raises(OSError):
        registry.register("m", fail_to_save, {}, {})
    assert registry.versions("m") == [1]
    assert registry.register("m", make_save_fn("third"), {}, {"score": None}) == 3

    assert files.read_json(spark, f"{registry.folder('m', 1)}/model.json") == "first"
    assert files.read_json(spark, f"{registry.folder('m')}/model.json") == "third"
    assert to_sorted_tuples(registry.log()) == [
        ("m", 1, "score", "metric", 0.5, False),
        ("m", 1, "size", "param", 1.0, False),
        ("m", 3, "score", "metric", None, True),
    ]
    for missing_model in (("m", 2), ("other",)):
        with pytest.raises(ModelNotFound):
            registry.folder(*missing_model)


def test_upsert_handles_replays_partial_writes_and_compaction(spark, table, tmp_path):
    schema = "key int, value string"
    target = UpsertTable(spark, str(tmp_path), schema, ["key"], deltas_per_snapshot=3)
    assert target.read().isEmpty()
    target.start(table(schema, [(1, "a"), (2, "a")]))
    target.upsert(table(schema, [(2, "b"), (3, "b")]), 1)
    target.upsert(table(schema, [(1, "replayed")]), 1)

    (tmp_path / "0000000002-delta").mkdir()
    (tmp_path / "0000000002-delta" / "part-0.parquet").write_text("half-written")
    assert to_sorted_tuples(target.read()) == [(1, "a"), (2, "b"), (3, "b")]

    for value in "cde":
        target.upsert(table(schema, [(3, value)]))
    assert to_sorted_tuples(target.read()) == [(1, "a"), (2, "b"), (3, "e")]
    assert [folder.rsplit("/", 1)[1][9:] for folder in target.superseded()] == [
        "0-snapshot",
        "1-delta",
        "2-delta",
        "3-delta",
    ]


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_bounds_folder_count_without_losing_rows(
    spark, table, tmp_path, key
):
    schema = "key int, value int"
    UpsertTable(spark, str(tmp_path), schema, key).upsert(table(schema, [(0, 0)]))
    target = UpsertTable(spark, str(tmp_path), schema, key, deltas_per_snapshot=3)
    for i in range(1, 20):
        target.upsert(table(schema, [(i % 5, i)]))
        # Superseded folders: one from the other run, plus those replaced by the last two-tier compaction.
        assert len(target.live()) <= 5 and len(target.superseded()) <= 1 + 2 * 3
    assert to_sorted_tuples(target.read()) == sorted(
        (i % 5, i) for i in range(15 if key else 0, 20)
    )
    assert (
        tmp_path / "0000000000-delta"
    ).exists(), "what another run wrote is never removed"


@pytest.mark.parametrize(
    ("count", "pushed"), [(20, "In(id"), (500, "LessThanOrEqual(id,499)")]
)
def test_batch_key_filter_is_pushed_down_to_scan(spark, table, capsys, count, pushed):
    df = table("id bigint", [(i,) for i in range(1000)]).filter(
        build_pushdown_filter(spark.range(count), "id")
    )
    df.explain("formatted")
    assert pushed in capsys.readouterr().out and df.count() == count
