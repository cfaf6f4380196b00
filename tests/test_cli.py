"""End-to-end CLI tests, from supplier CSV to training pairs and search results."""

import pytest

from staylens.cli import build_parser, jobs, main
from tests.support import to_sorted_tuples


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert len(jobs()) > 90 and all(name in help_text for name in jobs())
    with pytest.raises(SystemExit):
        main(["search_topk"])


def test_downstream_jobs_read_upstream_output(spark, tmp_path, caplog):
    # Synthetic CSV in the supplier's raw format.
    rows = ("Estrévia,1,FiveStar", "Estrévia,2,OneStar", "Other,3,OneStar")
    csv_text = "\n".join(["countyName, HotelCode, HotelRating", *rows])
    (tmp_path / "raw.csv").write_text(csv_text, encoding="latin-1")
    output_args = f"--out-dir {tmp_path}"
    main(
        f"features --catalog {tmp_path}/raw.csv --file-format csv --country Estrévia {output_args}".split()
    )
    main(f"generate --count 40 --seed 7 {output_args}".split())
    input_args = (
        f"--requests {tmp_path}/synthetic_requests --items {tmp_path}/item_features"
    )
    main(f"pairs {input_args} {output_args} --save {tmp_path}/saved".split())
    assert "Kept 2 hotels" in caplog.text
    saved_df = spark.read.parquet(str(tmp_path / "saved")).select(
        "q__budget_tier", "label", "i__hotel_id"
    )
    expected = [("BUDGET", 0, 1), ("BUDGET", 1, 2), ("LUXURY", 0, 2), ("LUXURY", 1, 1)]
    assert to_sorted_tuples(saved_df.distinct()) == expected


def test_profile_and_ask_print_results(awkward_dir, capsys):
    catalog_args = ["--catalog", f"{awkward_dir}/hotel_catalog.parquet"]
    main(["profile", *catalog_args])
    assert "-40|" in capsys.readouterr().out
    lexicon_args = ["--lexicon", f"{awkward_dir}/lexicon.parquet"]
    main(["ask", "--text", "pool in aldm", "--k", "2", *lexicon_args, *catalog_args])
    assert capsys.readouterr().out.lower().count("aldam") == 2


def test_supplier_csv_is_ingested_indexed_and_searched(
    spark, awkward_dir, tmp_path, caplog
):
    (tmp_path / "raw.csv").write_text(
        "countyName, HotelCode, cityName\nNetherlands,8,Aldam\n"
    )
    catalog_args = f"--catalog {tmp_path}/catalog"
    main(f"ingest --csv {tmp_path}/raw.csv --table {tmp_path}/catalog".split())
    main(
        f"index {catalog_args} --vectors {tmp_path}/absent --location {tmp_path}/index".split()
    )
    assert "without vectors" in caplog.text and "Indexed 1 documents" in caplog.text
    input_args = f"--searches {awkward_dir}/search_log.parquet --lexicon {awkward_dir}/lexicon.parquet"
    main(f"search {catalog_args} {input_args} --save {tmp_path}/answers".split())
    results = spark.read.parquet(str(tmp_path / "answers"))
    assert to_sorted_tuples(results.select("place", "hotel_id").distinct()) == [(1, 8)]


def test_tier_classifier_is_trained_listed_and_applied(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "texts.csv").write_text("text,label\n" + "cheap,2\nquiet,3\n" * 10)
    output_args = f"--out-dir {tmp_path}"
    main(f"runs {output_args}".split())
    assert "budget-classifier" not in capsys.readouterr().out
    main(
        f"train_tiers --texts {tmp_path}/texts.csv --file-format csv {output_args}".split()
    )
    main(f"runs {output_args}".split())
    assert "budget-classifier" in capsys.readouterr().out
    input_args = f"--searches {awkward_dir}/search_log.parquet --lexicon {awkward_dir}/lexicon.parquet"
    main(f"label_tiers {input_args} {output_args} --save {tmp_path}/tiers".split())
    tiers = spark.read.parquet(str(tmp_path / "tiers"))
    cheap_searches = tiers.filter(
        "corrected LIKE '%cheap%' AND corrected NOT LIKE '%quiet%'"
    )
    assert to_sorted_tuples(cheap_searches.select("tier").distinct()) == [("BUDGET",)]
