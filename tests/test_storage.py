"""Tests for storage round trips, failed writes and missing paths."""

import json
from datetime import date, datetime
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from quotemill.operators.ordering import keep_latest
from quotemill.schemas import BAR_SCHEMA
from quotemill.sources import files, history_csv, summary_json
from quotemill.sources.history_store import HistoryStore
from quotemill.sources.news_json import parse_responses
from quotemill.sources.summary_json import (
    parse_summaries,
    read_summary_json,
    write_summary_json,
)
from quotemill.sources.summary_xml import read_summary_xml, write_summary_xml
from quotemill.sources.versioned import VersionedTable
from tests.helpers import (
    assert_tables_equal,
    make_bars_df,
    collect_column,
    bar_date,
    make_df,
    plans,
    collect_dicts,
    collect_tuples,
)

SUMMARY_SCHEMA = (
    "ticker string, list_place bigint, name string, analyzed_at timestamp_ntz, quote_date date, open double, "
    "high double, low double, close double, volume bigint, sentiment double, next_day double, next_week double"
)
SUMMARY_VALUES = (
    datetime(2024, 3, 1, 18),
    date(2024, 3, 1),
    30.1,
    1e21,
    None,
    0.1 + 0.2,
    2**53 + 1,
    0.0001,
    30.13,
    -3.0,
)


@pytest.fixture
def summary(spark):
    rows = [
        ("Z3.ZA", 1, "Ação & Cia", *SUMMARY_VALUES),
        ('{"<\t>', 2, ' two\r\n    "lines" ]]> 📈 ', *SUMMARY_VALUES),
        {"ticker": "EMPTY", "list_place": 3, "name": ""},
        {"ticker": "NULL", "list_place": 4},
    ]
    return make_df(spark, SUMMARY_SCHEMA, rows[::-1])


def test_history_csv_has_standard_header_and_is_sorted_by_date(spark, tmp_path):
    rows = [
        ("A.ZA", bar_date(2), 2.5, None, 1.0, 2.0, None, 0.0, 0.0),
        ("A.ZA", bar_date(1), 1.0, 1.0, 1.0, 1.0, 7, 0.5, 2.0),
    ]
    history_csv.write_history_folder(make_df(spark, BAR_SCHEMA, rows), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "A.ZA_historico.csv": "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"
        "2023-01-01,1.0,1.0,1.0,1.0,7,0.5,2.0\n"
        "2023-01-02,2.5,,1.0,2.0,,0.0,0.0\n"
    }


def test_csv_round_trip_preserves_special_tickers_and_numeric_precision(
    spark, tmp_path
):
    tickers = [
        "^IDX",
        "A B+C",
        "../up",
        "_X",
        ".X",
        "A:B*[1]?{a,b}\\",
        "100%2F",
        "É📈",
        "X=1#",
        "",
        "%",
    ]
    rows = [
        (
            ticker,
            bar_date(1),
            1e-7,
            1e21,
            0.1 + 0.2,
            47.919998168945312,
            2**53 + 1,
            None,
            -0.5,
        )
        for ticker in tickers
    ]
    bars = make_df(spark, BAR_SCHEMA, rows)
    folder = tmp_path / "a folder é"
    history_csv.write_history_folder(bars, str(folder))
    actual = history_csv.parse_file_bars(
        history_csv.read_history_folder(spark, str(folder))
    )
    assert collect_dicts(actual, "ticker") == collect_dicts(bars, "ticker")
    assert list(tmp_path.iterdir()) == [folder]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="is not a file name"):
        files.write_files(
            make_df(spark, "history_files", [("../escape", "")]),
            str(tmp_path / "inner"),
        )


def test_loading_one_ticker_reads_only_its_bucket(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    assert store.load(["T1"]).count() == 0
    store.save(make_bars_df(spark, **{f"T{i}": [3, 1, 2] for i in range(60)}))
    ticker_bars = store.load(["T1"])
    assert collect_column(ticker_bars, "close") == [3, 1, 2]
    assert store.load([]).count() == store.load(["UNKNOWN"]).count() == 0
    bucket_file = ticker_bars.select(F.input_file_name()).first()[0]
    for path in tmp_path.rglob("*.parquet"):
        if not bucket_file.endswith(f"{path.parent.name}/{path.name}"):
            path.write_text("made unreadable for the test")
    assert (
        collect_column(store.load(["T1"]), "close")
        == collect_column(store.load(ticker_bars), "close")
        == [3, 1, 2]
    )


def test_bucket_count_scales_with_store_size_and_is_discovered_by_readers(
    spark, tmp_path
):
    bars = make_bars_df(spark, **{f"T{i}": [i, 1] for i in range(300)})
    HistoryStore(spark, str(tmp_path), bucket_bytes=1_000).save(bars)
    initial_file_count, final_file_count = (
        len(list(folder.rglob("*.parquet"))) for folder in sorted(tmp_path.glob("0*"))
    )
    assert final_file_count > 2 * initial_file_count
    store = HistoryStore(spark, str(tmp_path))
    ticker_bars = store.load(bars.filter("ticker = 'T7'"))
    assert (
        collect_column(ticker_bars, "close") == [7, 1]
        and len(ticker_bars.inputFiles()) == 1
        and "EqualTo(ticker,T7)" in plans(ticker_bars)
    )
    assert_tables_equal(store.load(bars), bars)


def test_incremental_write_does_not_list_old_versions(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint", max_folders=2)
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "children", Mock(side_effect=AssertionError("listed")))
        for i in (1, 2, 3):
            table.add(spark.range(i, i + 1))
        assert collect_column(table.read(), "id", "id") == [0, 1, 2, 3]
    assert sorted(table.superseded() + table.folders()) == sorted(
        map(str, tmp_path.glob("0*"))
    )
    (tmp_path / "_live").write_text("")
    assert collect_column(table.read(), "id", "id") == [0, 1, 2, 3]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) as id")
        )
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(1)))
    assert table.read().count() == 4


def test_batch_replay_is_idempotent_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", max_folders=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_column(table.read(), "id", "id") == [0, 1, 2, 3]
    assert len(table.folders()) == 2


def test_compacts_small_increments_without_rewriting_large_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", max_folders=4)
    table.replace(spark.range(100_000))
    (base_folder,) = table.folders()
    for batch_id in range(8):
        table.add(spark.range(100_000 + batch_id, 100_001 + batch_id), batch_id)
    assert base_folder in table.folders() and len(table.folders()) <= 4
    assert collect_column(table.read(), "id", "id") == list(range(100_008))


def test_add_upserts_when_merge_function_is_set(spark, tmp_path):
    schema = "key string, seq int"
    table = VersionedTable(
        spark, str(tmp_path), schema, lambda df: keep_latest(df, ["key"], "seq"), 2
    )
    for rows in ([("a", 5), ("b", 1)], [("a", 2)], [("b", 3), ("c", 1)]):
        table.add(make_df(spark, schema, rows))
    assert collect_tuples(table.read(), "key", "seq") == [("a", 5), ("b", 3), ("c", 1)]


def test_summary_json_is_ordered_object_keyed_by_ticker(spark, tmp_path, summary):
    path = tmp_path / "summary.json"
    write_summary_json(summary, ["list_place"], str(path))
    document = json.loads(path.read_bytes())
    assert list(document) == collect_column(summary, "ticker", "list_place")
    assert document["Z3.ZA"] == {
        "nome_empresa": "Ação & Cia",
        "data_analise": "2024-03-01 18:00:00",
        "ultima_cotacao": {
            "data": "2024-03-01",
            "abertura": 30.1,
            "alta": 1e21,
            "baixa": None,
            "fechamento": 0.1 + 0.2,
            "volume": 2**53 + 1,
        },
        "sentimento_noticias": 0.0001,
        "previsoes_ia": {"proximo_dia": 30.13, "proxima_semana": -3.0},
    }
    assert "Ação".encode() in path.read_bytes()
    assert collect_dicts(
        read_summary_json(spark, str(path)), "ticker"
    ) == collect_dicts(summary, "ticker")


@pytest.mark.parametrize(
    ("indent", "newline"), [(4, "\n"), (4, "\r\n"), (2, "\n"), (None, "\n")]
)
def test_reads_json_from_other_writers(spark, tmp_path, summary, indent, newline):
    path = tmp_path / "summary.json"
    write_summary_json(summary, ["list_place"], str(path))
    path.write_text(
        json.dumps(json.loads(path.read_bytes()), indent=indent), newline=newline
    )
    assert_tables_equal(read_summary_json(spark, str(path)), summary)


def test_json_round_trip_preserves_order_across_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    summary = make_df(
        spark,
        SUMMARY_SCHEMA,
        [
            (f"T{position * 7 % 200}", position, "é", *SUMMARY_VALUES)
            for position in range(1, 201)
        ],
    )
    write_summary_json(summary, ["list_place"], str(tmp_path / "summary.json"))
    assert_tables_equal(
        read_summary_json(spark, str(tmp_path / "summary.json")), summary
    )


@pytest.mark.parametrize("layout", ["lines", "  ", "\t"])
def test_reads_json_lines_and_indented_json_in_parallel(
    spark, tmp_path, configure, layout
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    entries = {
        f"T{position * 7 % 200}": {"nome_empresa": f"é {position}"}
        for position in range(1, 201)
    }
    lines = "".join(
        json.dumps({ticker: record}) + "\r\n\n" for ticker, record in entries.items()
    )
    path = tmp_path / "summary.json"
    path.write_text(lines if layout == "lines" else json.dumps(entries, indent=layout))
    actual = collect_tuples(
        read_summary_json(spark, str(path)), "list_place", "ticker", "name"
    )
    assert actual == [
        (position, ticker, f"é {position}")
        for position, ticker in enumerate(entries, 1)
    ]
    assert (
        summary_json._read_json_chunks(spark, str(path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    path.write_bytes(path.read_bytes()[:-10])
    assert read_summary_json(spark, str(path)).isEmpty()


def test_missing_or_truncated_summary_is_logged_and_returns_no_rows(
    spark, tmp_path, summary, caplog
):
    path = tmp_path / "summary.json"
    assert_tables_equal(read_summary_json(spark, str(path)), summary.limit(0))
    assert read_summary_xml(spark, str(path)).count() == 0
    assert "There is no summary" in caplog.text
    write_summary_json(summary, ["list_place"], str(path))
    path.write_bytes(b"\n".join(path.read_bytes().split(b"\n")[:3]))
    assert read_summary_json(spark, str(path)).count() == 0
    assert "not one well-formed JSON object" in caplog.text


def test_non_string_company_name_parses_as_null(spark):
    names = ["NaN", '{"a": 1}', "7", "true", "null", '["x"]', '"NaN"', '"{}"']
    bodies = [
        (file_id, f'{{"A": {{"nome_empresa": {name}, "sentimento_noticias": 1}}}}')
        for file_id, name in enumerate(names)
    ]
    parsed = parse_summaries(make_df(spark, "summary_files", bodies))
    assert collect_column(parsed, "name", "file_id") == [None] * 6 + ["NaN", "{}"]
    assert set(collect_tuples(parsed, "sentiment")) == {(1,)}


def test_rejects_malformed_body_with_spoofed_end_marker(spark):
    valid_body = '{"articles": [{"title": "a"}]}'
    suffixes = [
        '],"complete":true} <html>',
        '],"marker":true}',
        '],"marker":""}',
        "]}",
        ",{}",
    ]
    bodies = [
        valid_body,
        '{"articles": 5}',
        *(valid_body + suffix for suffix in suffixes),
    ]
    rows = [
        {"response_id": response_id, "http_status": 200, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    parsed = parse_responses(make_df(spark, "news_responses", rows))
    assert collect_column(parsed, "reason", "response_id") == [None, None] + [
        "bad_body"
    ] * len(suffixes)


def test_summary_xml_is_well_formed_and_ordered(spark, tmp_path, summary):
    path = tmp_path / "summary.xml"
    write_summary_xml(
        summary.withColumn("name", F.concat("name", F.lit("\x00\x1b"))),
        ["list_place"],
        str(path),
    )
    root = ElementTree.parse(path).getroot()
    assert path.read_bytes().startswith(b"<?xml") and root.tag == "AnaliseAcoes"
    assert [company.get("ticker") for company in root] == collect_column(
        summary, "ticker", "list_place"
    )
    assert [company.findtext("Nome") for company in root] == collect_column(
        summary, "name", "list_place"
    )
    assert " ".join(element.tag for element in root[0].iter()) == (
        "Empresa Nome DataAnalise UltimaCotacao Data Abertura Alta Fechamento Volume SentimentoNoticias "
        "PrevisoesIA proximo_dia proxima_semana"
    )
    assert collect_dicts(read_summary_xml(spark, str(path)), "ticker") == collect_dicts(
        summary.drop("list_place"), "ticker"
    )


@pytest.mark.parametrize("write", [write_summary_json, write_summary_xml])
def test_only_non_empty_summary_overwrites_existing_file(tmp_path, summary, write):
    path = tmp_path / "summary"
    path.write_text("earlier")
    assert not write(summary.limit(0), ["list_place"], str(path))
    assert path.read_bytes() == b"earlier"
    assert write(summary, ["list_place"], str(path))
    assert b"Z3.ZA" in path.read_bytes()
    assert list(tmp_path.iterdir()) == [path]


def test_writes_summary_on_filesystem_without_concat_support(spark, tmp_path, summary):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./output", tmp_path.as_uri()
    )
    for df in (summary.filter("list_place = 1"), summary):
        write_summary_json(df, ["list_place"], "viewfs://mounted/output/summary.json")
        assert list(
            json.loads((tmp_path / "summary.json").read_bytes())
        ) == collect_column(df, "ticker", "list_place")


def test_overwrites_summary_when_filesystem_rename_fails(
    spark, tmp_path, summary, monkeypatch
):
    original_replace = files._replace

    def replace_with_failing_rename(session, fs, source, target):
        original_replace(
            session, Mock(wraps=fs, rename=lambda *_: False), source, target
        )

    monkeypatch.setattr(files, "_replace", replace_with_failing_rename)
    path = tmp_path / "summary.json"
    path.write_text("earlier")
    write_summary_json(summary, ["list_place"], str(path))
    assert_tables_equal(read_summary_json(spark, str(path)), summary)
