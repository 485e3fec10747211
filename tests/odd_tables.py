"""Small input tables covering edge cases. All names, texts and corrupt documents are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from quotemill.schemas import VALUE_COLUMNS
from quotemill.sources.tables import table_path
from tests.helpers import make_arrow_table, parse_utc

COMPANY_NAMES = {
    "AAA3.ZA": "Alfa Óleo & Gás",
    "AAA4.ZA": "Alfa Óleo & Gás",
    "ALF3.ZA": "Alfa",
    "BET3.ZB": "Beta (Holding) S.A.",
    "BET4.ZB": "BETA (holding) s.a.",
    "^IDX": "d'Oeste <Índice>",
    "A B+C.X.ZB": " Gama ",
    "É📈.ZA": "Ωx",
    "BLK3.ZA": " \t",
    "NIL3.ZA": "",
    "ONE3.ZC": "¤",
    "NEW3.ZC": "Sem Notícia",
}
PRICED_TICKERS = [*list(COMPANY_NAMES)[:-1], "OLD3.ZA"]

LEXICON = [
    ("bom", "valence", 1.7),
    ("ótimo", "valence", 2.7),
    ("ruim", "valence", -1.7),
    ("leve", "valence", 0.1),
    ("nulo", "valence", 0.0),
    ("muito", "degree", 0.293),
    ("pouco", "degree", -0.293),
    ("não", "negation", 0.0),
    ("mas", "contrast", 0.0),
]

_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
_ZONES = ["America/Sao_Paulo", "Asia/Tokyo", "America/New_York", "Pacific/Kiritimati"]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 0.545]
_WORDS = "bom BOM Ótimo ÓTIMO ruim RUIM, (leve) nulo muito pouco não NÃO mas “bom” 40% - !!! ?? ? e a de 📈".split()


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each named input table as Parquet and return the data directory."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate and write all input tables, and return the data directory."""
    rng = random.Random(seed)
    bars = {
        ticker: _bars(rng, length)
        for ticker, length in zip(
            PRICED_TICKERS, [420, 210, 190, 150, 90] * 2 + [1, 30]
        )
    }
    requested_names = [
        *COMPANY_NAMES.values(),
        None,
        "alfa",
        "Alfa ",
        "Nenhuma",
        *["Alfa"] * 20,
    ]
    return write_tables(
        data_dir,
        companies=[
            (ticker, name, 5 - i)
            for i, (ticker, name) in enumerate(COMPANY_NAMES.items())
        ],
        price_history=_assign_random_ids(
            rng, "row_id", _generate_stored_rows(rng, bars)
        ),
        quote_feed=_assign_random_ids(rng, "seq", _generate_feed_rows(rng, bars)),
        history_files=_generate_history_files(rng, bars),
        news_responses=_assign_random_ids(rng, "response_id", _generate_responses(rng)),
        articles=_generate_articles(rng),
        lexicon=LEXICON,
        summary_files=_assign_random_ids(
            rng, "file_id", [{"body": body} for body in _generate_summary_bodies(rng)]
        ),
        dashboard_requests=[
            (request_id, parse_utc("2024-03-01"), name)
            for request_id, name in enumerate(requested_names)
        ],
    )


def _assign_random_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Assign each row a unique ID. IDs are unordered, non-contiguous and may be negative."""
    return [
        row | {id_column: id_}
        for row, id_ in zip(rows, rng.sample(range(-9_000, 90_000), len(rows)))
    ]


def _bars(rng: random.Random, length: int) -> dict[date, dict]:
    trade_dates = sorted(
        rng.sample(
            [
                date(2024, 3, 1) - timedelta(days=offset)
                for offset in range(length * 4 // 3)
            ],
            length,
        )
    )
    close, bars = rng.uniform(5, 50), {}
    for i, trade_date in enumerate(trade_dates):
        split = rng.choices([0.0, 2.0, 0.5, -1.0], [100, 1, 1, 1])[0]
        if not 30 <= i < 85 or length < 200:
            close = round(
                close * (1 + rng.gauss(0, 0.03)) / (split if split > 0 else 1), 3
            )
        volume = rng.choices(
            [rng.randrange(100, 200), 900, 0, 2**53 + 1, -1], [90, 5, 3, 1, 1]
        )[0]
        dividends = rng.choices([0.0, 0.3, 900.0, -1.0], [60, 2, 1, 1])[0]
        bars[trade_date] = dict(
            zip(
                VALUE_COLUMNS,
                (close, close + 0.125, close - 0.125, close, volume, dividends, split),
            )
        )
    return bars


def _inject_edge_case_value(rng: random.Random, bar: dict, probability: float) -> dict:
    if rng.random() >= probability:
        return bar
    column = rng.choice(VALUE_COLUMNS)
    return bar | {
        column: None if column == "volume" else rng.choice(_EDGE_CASE_NUMBERS)
    }


def _generate_stored_rows(rng: random.Random, bars: dict) -> list[dict]:
    return [
        {"ticker": ticker, "trade_date": trade_date}
        | _inject_edge_case_value(rng, bar, 0.06)
        for ticker, history in bars.items()
        for trade_date, bar in list(history.items())[
            : max(1, len(history) - rng.randrange(8))
        ]
        for _ in range(rng.choices([0, 1, 3], [1, 40, 3])[0])
        if ticker != "BLK3.ZA"
    ]


def _generate_feed_rows(rng: random.Random, bars: dict) -> list[dict]:
    rows = []
    for ticker, history in (bars | {"FEED.ZZ": _bars(rng, 2)}).items():
        exchange_tz = rng.choice(_ZONES)
        for trade_date, bar in list(history.items())[-140:]:
            for _ in range(rng.choices([0, 1, 2, 12], [1, 20, 5, 1])[0]):
                bar_ts = datetime(
                    *trade_date.timetuple()[:3],
                    rng.choice([0, 12, 23]),
                    tzinfo=ZoneInfo(exchange_tz),
                )
                fetched_at = bar_ts + timedelta(
                    hours=rng.choice([-1, 0, 0.5, 6, 24, 25, 90])
                )
                timestamps = {
                    "bar_ts": bar_ts if rng.random() > 0.02 else None,
                    "fetched_at": fetched_at,
                }
                rows.append(
                    {"ticker": ticker, "exchange_tz": exchange_tz}
                    | timestamps
                    | _inject_edge_case_value(rng, bar, 0.08)
                )
    return rows


def _generate_history_files(rng: random.Random, bars: dict) -> list[tuple]:
    def generate_csv_lines(ticker: str) -> list[str]:
        edge_case_strings = [
            "",
            "n/d",
            "12d",
            "NaN",
            "inf",
            "1e2",
            "12.9",
            "-7.9",
            " 4",
            "1e400",
            "-",
            "1.2.3",
        ]
        rows = (
            [
                str(trade_date),
                *(
                    rng.choice(edge_case_strings) if rng.random() < 0.01 else str(value)
                    for value in values
                ),
            ]
            for trade_date, bar in list(bars[ticker].items())[:-5]
            for values in [(bar | {"volume": bar["volume"] % 1000}).values()]
        )
        return [",".join(row[: rng.choices([8, 3, 1], [60, 1, 1])[0]]) for row in rows]

    first, second, third = (generate_csv_lines(ticker) for ticker in PRICED_TICKERS[:3])
    contents = {
        "AAA3.ZA": "\r\n".join(
            [
                _HEADER,
                *first[5:],
                "",
                "  ",
                *first[:5],
                f"{first[9][:10]},1,2,1,2,,0,0,extra",
                "",
            ]
        ),
        "AAA4.ZA": "\n".join(
            ["Date,Close,High,Low,Open,Volume,Dividends,Stock Splits,Note", *second]
        ),
        "ALF3.ZA": "\n".join(
            ["Date,Open,High,Low,Close,Volume", *third, "2024-03-01,1,1,1,1,1\n"]
        ),
        "BET3.ZB": f"{_HEADER}\n",
        "BET4.ZB": "",
        "A B+C.X.ZB": "Close,Date\n7,2023-01-05\n",
        "BLK3.ZA": f"{_HEADER}\n2023-02-28,1\n2023-02-30,1\n",
        "NIL3.ZA": "date,Close\n2023-02-28,1\n",
        "ONE3.ZC": f"{_HEADER}\n2023-2-3,1\n,,,\n",
        "OLD3.ZA": "\n".join([_HEADER, *generate_csv_lines("OLD3.ZA"), "2025-01-01,1"]),
    }
    return [
        (f"{ticker}_historico.csv", content) for ticker, content in contents.items()
    ]


def _generate_title(rng: random.Random) -> str | None:
    words = rng.choices(_WORDS, k=rng.randrange(1, 9))
    text = "".join(
        word + rng.choice("     \t\n\N{NO-BREAK SPACE}\N{EM SPACE}") for word in words
    )
    return rng.choices([text, text.upper(), None, "", "  "], [20, 2, 1, 1, 1])[0]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_article() -> dict:
        fields = {
            "source": rng.choice(
                [{"id": None, "name": "Diário"}, {"name": ""}, {}, None]
            ),
            "title": _generate_title(rng),
            "url": rng.choice(
                [None, "", *(f"https://news.example/{i}" for i in range(9))]
            ),
            "publishedAt": rng.choice(
                ["2024-02-15T16:10:00Z", "2024-02-15T23:10:00.25-03:00", "ontem", None]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.05}

    def generate_valid_body() -> str:
        document = {
            "status": "ok",
            "articles": [generate_article() for _ in range(rng.choice([1, 5, 26]))],
        }
        return json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    empty_titles_body = json.dumps(
        {"articles": [{"title": ""}] * 20 + [{"title": "bom"}]}
    )
    edge_cases = [
        None,
        "",
        "null",
        "<html></html>",
        "{}",
        '{"articles": []}',
        '{"articles": null}',
        "{'articles': []}",
    ]
    edge_cases += [
        empty_titles_body,
        generate_valid_body()[:-1],
        generate_valid_body() + " x",
        generate_valid_body() + "{}",
        f"[{generate_valid_body()}]",
    ]
    return [
        {
            "ticker": rng.choice(PRICED_TICKERS),
            "fetched_at": parse_utc("2024-02-27")
            + timedelta(minutes=rng.randrange(6) * 500),
            "http_status": rng.choices([200, 399, 400, None], [20, 1, 1, 1])[0],
            "body": body,
        }
        for body in edge_cases + [generate_valid_body() for _ in range(30)]
    ]


def _generate_articles(rng: random.Random) -> list[dict]:
    def generate_mentions(count: int) -> str:
        sampled_names = rng.choices(
            list(COMPANY_NAMES.values())[:-1],
            [6, 6, 6, 2, 2, 1, 1, 1, 1, 1, 1],
            k=count,
        )
        return "|".join(
            rng.choice([str, str.upper, str.lower])(name) for name in sampled_names
        )

    def generate_article() -> dict:
        title = _generate_title(rng)
        published_at = parse_utc("2024-02-01") + timedelta(hours=rng.randrange(120) * 6)
        return {
            "source_name": rng.choice(["Diário", "diário", "Portal", "", None]),
            "language": rng.choices(["pt", "PT", "en", None], [20, 1, 1, 1])[0],
            "published_at": published_at if rng.random() > 0.05 else None,
            "title": title and title + generate_mentions(rng.randrange(2)),
            "content": rng.choices(
                [
                    generate_mentions(1),
                    generate_mentions(2),
                    generate_mentions(12),
                    None,
                ],
                [8, 1, 0.1, 6],
            )[0],
            "landed_at": parse_utc("2024-03-01"),
        }

    rows = _assign_random_ids(
        rng, "article_id", [generate_article() for _ in range(260)]
    )
    return rows + rng.choices(rows, k=40) + rows[:1] * 100


def _generate_summary_bodies(rng: random.Random) -> list[str]:
    def generate_value():
        return rng.choices(
            [round(rng.uniform(1, 2000), 3), 1.015, -0.004, math.nan, None, "n/d", 7],
            [20] + [1] * 6,
        )[0]

    def generate_record(ticker: str):
        quote_date = str(date(2024, 3, 1) - timedelta(days=rng.randrange(12) * 9))
        quote = {
            name: generate_value()
            for name in ("abertura", "alta", "baixa", "fechamento", "volume")
        }
        fields = {
            "nome_empresa": rng.choices(
                [COMPANY_NAMES.get(ticker), ' a\r\n\t"b" ]]> \\ '], [9, 1]
            )[0],
            "data_analise": rng.choices(
                [f"{quote_date} 18:00:00", "2024-03-10 02:30:00", "ontem"], [40, 1, 3]
            )[0],
            "ultima_cotacao": rng.choices(
                [{"data": quote_date} | quote, {"data": "2024-02-30"}, "x"], [20, 1, 1]
            )[0],
            "sentimento_noticias": rng.choice(
                [0.15, -0.15, 0.1501, -0.3, -0.0, -0.00001, math.nan]
            ),
            "previsoes_ia": {
                "proximo_dia": generate_value(),
                "proxima_semana": generate_value(),
            },
        }
        partial_record = {
            name: value for name, value in fields.items() if rng.random() > 0.04
        }
        return rng.choices([partial_record, None, 3], [40, 1, 1])[0]

    def generate_body() -> str:
        entries = {
            ticker: generate_record(ticker)
            for ticker in rng.sample([*COMPANY_NAMES, "OLD3.ZA"], rng.randrange(1, 7))
        }
        return json.dumps(entries, indent=4, ensure_ascii=False)

    valid_bodies = [generate_body() for _ in range(40)]
    return [
        *valid_bodies,
        valid_bodies[0],
        generate_body()[:-2],
        generate_body() + "}",
        "[]",
        "{}",
        "",
        '{"{\\"<LONE>": {}}',
    ]
