"""Synthetic edge-case rows to add to the sample tables. Many are deliberately corrupt."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.schema import FIELDS, MEASURES, LEGACY_FIELD_NAMES, PREDICTION

NAN, INF = float("nan"), float("inf")
HEADER = (
    "Overall rank,Country or region,Score,GDP per capita,Social support,Healthy life expectancy,"
    "Freedom to make life choices,Generosity,Perceptions of corruption"
)
LINE = "1,Aland,7.5,1.1,1.2,0.9,0.5,0.2,0.3"

FILES = {
    "2020_mixed.csv": [
        HEADER + ',"Año  de (Edición)"\r',
        LINE + ",x\r",
        LINE + ",x\r",
        '2,"Bay, ""The"" Coast",7e0,+.5,1.,N/A,,"0.25",1e999,',
        "3000000000, Padded ,NaN,inf,1.5f,0x1p3,1_0,-,1e,",
        '4.0,"",1,1,1,1,1,1,"N/A",""',
        '5,"Open quote,1,1,1,1,1,1,1,x',
        '6,Stray "quote",1,1,1,1,1,1,1,x',
        '7,"Closed" early,1,1,1,1,1,1,1,x',
        "",
        "\r",
        LINE,
        LINE + ",x,y",
    ],
    "2021_no_trust.csv": [HEADER, LINE.removesuffix("0.3"), "2,Aland,6,1,1,1,1,1,N/A"],
    "2022_header_only.csv": [HEADER],
    "2022_twice.csv": [HEADER + ",Country", LINE + ",Aland"],
    "2022_bad_header.csv": ['"' + HEADER, LINE],
    "202x_no_year.csv": [HEADER, LINE],
    "2023_no_header.csv": [None, LINE],
}

REGISTER = [
    "Aland",
    "Alands",
    "Bland",
    "Nord  Sud Isles",
    "Côte Émeraude",
    "𝔸lpha 𝔹eta Land",
    "Abcdefghij",
]
NAMES = [
    *(
        "Aland",
        "\u2003Aland\u00a0",
        "ALAND",
        "land",
        "Xland",
        "Sud Nord Isles",
        "Cote Émeraude",
        "𝔸lpha Beta Land",
    ),
    *(
        "Abcdefghxx",
        "Abcdefghix",
        "",
        " \t",
        None,
        "Unknown",
        "Aland " + "and so on " * 60,
    ),
]


def fields(**overrides) -> dict:
    return {name: "Asia" if name == "continent" else 0.5 for name in FIELDS} | overrides


def _payloads() -> list[str | None]:
    current_name, legacy_name = next(iter(LEGACY_FIELD_NAMES.items()))
    records = [
        fields(),
        fields(**{legacy_name: None}),
        fields(**{current_name: "ignored", legacy_name: 2}),
        fields(**{legacy_name: "bad"}),
        fields(continent=None, trust=None),
        fields(continent="x" * 50, extra={"trust": "nested"}),
        fields(continent="x" * 51, trust="0.5", health=True, family=[1]),
        fields(continent=7),
        fields(happiness_score=None),
        {
            key.upper() if key == "trust" else key: value
            for key, value in fields(health="bad").items()
        },
        {},
    ]
    return [
        *map(json.dumps, records),
        None,
        "",
        "null",
        "[]",
        json.dumps([fields()]),
        json.dumps(fields())[:-1],
    ]


def _extra_rows() -> dict[str, list[dict]]:
    lines = [
        (name, no, text)
        for name, texts in FILES.items()
        for no, text in enumerate(texts, 1)
        if text is not None
    ]
    defaults = dict.fromkeys(MEASURES, 0.1)
    panel = [
        *(
            {"country": name, "report_year": 2010, "happiness_rank": 1, **defaults}
            for name in NAMES
        ),
        *(
            {
                "country": "Aland",
                "report_year": 1990,
                "happiness_rank": 3,
                **defaults,
                "trust": None,
            }
            for _ in range(7)
        ),
        {
            "country": "Bland",
            "report_year": 1991,
            "happiness_rank": 1,
            **defaults,
            "health": -1e-5,
            "generosity": -1e-6,
        },
        {
            "country": "Bland",
            "report_year": 1992,
            **dict.fromkeys(MEASURES, NAN),
            "economy": INF,
            "family": -INF,
        },
        {
            "country": "Aland",
            "report_year": 2014,
            "happiness_rank": -5,
            **dict.fromkeys(MEASURES, -0.0),
        },
    ]
    features = [
        fields(continent=label)
        for label in (None, "", " asia ", 'Say "hi", \\N', "Two\nlines", "Antarctica")
    ]
    features += [
        fields(economy=NAN, trust=INF),
        fields(happiness_score=-INF),
        fields(freedom=5e-324),
    ]
    # 02:30 on this date does not exist in the session time zone because of the DST transition.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    messages = [
        {
            "msg_offset": 10**6 - i,
            "record_key": 10**6 + i % 4,
            "sent_at": dst_gap_time,
            "payload": payload,
        }
        for i, payload in enumerate(_payloads())
    ]
    return {
        "report_lines": [
            {"line_id": 10**6 + i, "file_name": name, "line_no": no, "line_text": text}
            for i, (name, no, text) in enumerate(lines)
        ],
        "country_years": [{"row_id": 10**6 + i, **row} for i, row in enumerate(panel)],
        "countries": [
            {
                "country_id": 10**6 - i,
                "country_name": name,
                "continent_code": ["AN", "NA", None, "??"][i % 4],
            }
            for i, name in enumerate(REGISTER)
        ],
        "continents": [],
        "served_trees": [],
        "feature_rows": [{"row_id": -i, **row} for i, row in enumerate(features)],
        "feature_messages": messages * 2,
        "predicted_data": [
            {
                "prediction_id": 10**6 + i,
                "record_key": 10**6 - i,
                **row,
                PREDICTION: [NAN, 1.0, None][i % 3],
            }
            for i, row in enumerate(features)
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Write each sample table as a directory of two Parquet files: the original rows and the edge-case rows."""
    for name, rows in _extra_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, output_dir / f"{name}.parquet" / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{name}.parquet" / "awkward.parquet",
        )
