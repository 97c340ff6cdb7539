"""Generators for small versions of the standard tables, filled with edge cases.

All data is synthetic, and much of it is intentionally malformed. Values are sampled from short
lists so that ties, duplicates and boundary values occur often.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterline.schema import ARRIVAL_SCHEMA, CODE_SCHEMA, GAZETTEER_SCHEMA, TRIP_SCHEMA

NAN = float("nan")
HOT_LOCATION = "North,Mill Lane"
LOCATIONS = [
    *[HOT_LOCATION] * 8,
    "North,Mill/Lane",
    "North,Mill,Lane",
    "north,Mill Lane",
    " North,Mill Lane ",
    'South,"Quay"',
    "South,Back\\slash\\",
    "South,Two\r\nLines",
    "Éast,Pier",
    "E\u0301ast,Pier",
    "\uff5eWave,Bay",
    "\U0001f695Cab,Rank",
    "South," + "long " * 600,
    "EWR,Airfield",
    "Unknown",
    "Unknown,NV",
    "Unknownville,Square",
    "NA",
    ",No borough",
    "",
    None,
]
VENDORS = ["Acme, Inc.", "ACME, INC.", "extra", "a`b", "pu_longitude", "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-11-31 08:00:00",
    "2023-11-05T01:00:00",
    "2023-11-5 01:00:00",
    " 2023-11-05 01:00:00",
    "2023-11-05 01:00:00\n",
    "2023-11-05 24:00:00",
    "2023-11-05 23:59:60",
    "2023-11-05 01:00:00.5",
    "0000-01-01 00:00:00",
]
# North American DST transitions skip the first of these hours and repeat the second.
START_TIMES = [
    datetime(2023, 3, 12, 2),
    datetime(2023, 11, 5, 1),
    datetime(2023, 10, 29, 1),
    datetime(2023, 10, 31, 23, 59),
    datetime(1969, 12, 31, 23, 59),
]
OFFSETS = [0, 0, 60, 120, 121, 900, 1801, 3600, 3660, 3661]
DURATIONS = [60, 60, 60, 61, 61, 63, 600, 0, -300, 3600, 10_800, 86_400, 86_401]
DELAYS = [0, 1, 600, 600, 7200, 172_800, 172_800.000001, 172_801, -0.5, 900_000]
AMOUNTS = [0.0, -0.0, 2.5, 2.5, -2.5, 0.1 + 0.2, 1e6, NAN, None]
BOUNDING_BOX_CORNERS = [(-31.75, 44.35), (-31.05, 44.85)]
POINTS = [
    (-31.4, 44.6),
    (-31.41, 44.6),
    *BOUNDING_BOX_CORNERS,
    (-31.2, 44.5),
    (150, -30),
]


def _generate_trip(rng):
    start = rng.choice(START_TIMES) + timedelta(seconds=rng.choice(OFFSETS))
    end = start + timedelta(seconds=rng.choice(DURATIONS))
    return start, {
        "vendor": rng.choice(VENDORS),
        "lpep_pickup_datetime": (
            str(start) if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
        ),
        "lpep_dropoff_datetime": (
            str(end) if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
        ),
        "store_and_fwd_flag": rng.choice(["N", "N", "Y", "y", "", None]),
        "rate_type": rng.choice(["Metered", "metered", "Flat", "", None]),
        "pu_location": rng.choice(LOCATIONS),
        "do_location": rng.choice(LOCATIONS),
        "passenger_count": rng.choice([0.0, -0.0, 1.0, -1.0, 1.5, 6.0, 7.0, NAN, None]),
        "payment_type": rng.choice(["Card", "Cash", "null", None]),
        "trip_type": rng.choice(["Street-hail", "Dispatch", "dispatch", None]),
        "congestion_surcharge": rng.choice([None, None, NAN, -1.0]),
        **{
            name: rng.choice(AMOUNTS)
            for name in (
                "trip_distance",
                "fare_amount",
                "extra",
                "tip_amount",
                "total_amount",
            )
        },
    }


def _generate_trip_variant(rng, start, record):
    """Return a duplicate, reversal, correction or time-shifted copy of the record."""
    shift = timedelta(seconds=rng.choice([1, 120, 121]))
    time_columns = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
    valid_time_columns = [
        name for name in time_columns if record[name] not in INVALID_TIMESTAMPS
    ]
    overrides = [
        {},
        {
            name: NAN
            for name in ("extra", "congestion_surcharge")
            if record[name] is None
        },
        {"total_amount": -(record["total_amount"] or 0.0)},
        {"tip_amount": 9.0},
        {
            name: str(datetime.fromisoformat(record[name]) + shift)
            for name in valid_time_columns
        },
    ]
    return start, record | rng.choice(overrides)


def _generate_trips(rng, count, existing_trips=()):
    trips = [_generate_trip(rng) for _ in range(count)]
    return trips + [
        _generate_trip_variant(rng, *rng.choice([*trips, *existing_trips]))
        for _ in range(count)
    ]


def _generate_arrivals(rng, raw_trips):
    trips = _generate_trips(rng, 200, raw_trips[:100])
    unseen_categories = {
        "vendor": "Newcomer",
        "pu_location": "West,New B",
        "do_location": "West,New A",
    }
    trips.append(
        (trips[0][0], trips[0][1] | unseen_categories | {"payment_type": "Voucher"})
    )
    ids = rng.sample(range(10 * len(trips)), len(trips))
    return [
        record
        | {
            "arrival_id": arrival_id,
            "arrived_at": start + timedelta(seconds=rng.choice(DELAYS)),
        }
        for arrival_id, (start, record) in zip(ids, trips, strict=True)
    ]


def _format_csv_field(rng, value):
    if value is None or value != value:
        return rng.choice(["", "NA", "N/A", "NaN", "NULL", "null", '""', '"NA"'])
    text = str(value).replace("\r", "").replace("\n", "")
    omit_quotes = not set(text) & set(',"') and rng.random() < 0.8
    return text if omit_quotes else '"' + text.replace('"', '""') + '"'


def _generate_csv_lines(rng):
    trip_columns = TRIP_SCHEMA.names
    uppercase_header = ",".join(trip_columns[::-1]).upper().replace("_", " ")
    headers = {
        "plain.csv": (",".join(trip_columns), trip_columns),
        "spelt 100%+.csv": (f"\ufeff{uppercase_header}", trip_columns[::-1]),
        "notes.csv": ('"Z, Note",Vendor,tip amount,extra ,,Seats', None),
        "clash.csv": ("Tip Amount,tip_amount", ["tip_amount"] * 2),
        "broken.csv": ('vendor,"extra', ["vendor", "extra"]),
        "blank.csv": ("", ["vendor"]),
    }
    numeric_strings = [
        "1",
        "+1.",
        "-.5",
        "1e3",
        "1E-2",
        " 1",
        "1d",
        "0x1",
        "Infinity",
        "nan",
        ".",
    ]
    rows = [{"file_name": "bare.csv", "line_no": 1, "line_text": "vendor,extra"}]
    for file_name, (header, columns) in headers.items():
        lines = [header, "", header.lstrip("\ufeff"), 'a"b,1', '"a"b,1', '"open,1', ","]
        for _, record in _generate_trips(rng, 15):
            if columns:
                lines.append(
                    ",".join(_format_csv_field(rng, record[name]) for name in columns)
                )
            else:
                lines.append(
                    f'"say ""hi""",Acme,{rng.choice(numeric_strings)},{2**63},NA,-{2**63}'
                )
        first_line_no = rng.choice([1, 5])
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, first_line_no)
        ]
    return rng.sample(rows, len(rows))


def _build_category_codes():
    values_by_domain = {
        "store_and_fwd_flag": ["N", "Y"],
        "rate_type": ["Retired", "Metered", None],
        "location": [None, *LOCATIONS[7:22], HOT_LOCATION, "", None],
        "ordered_through_phone_or_app": ["Street-hail", "Dispatch"],
        "unrelated": ["Card"],
    }
    return [
        {
            "column_name": domain,
            "original_value": value,
            "imputed_value": code + (code > 9),
        }
        for domain, values in values_by_domain.items()
        for code, value in enumerate(values)
    ]


def _generate_archive(rng):
    rows = []
    for start, record in _generate_trips(rng, 150):
        end = start + timedelta(seconds=rng.choice([*DURATIONS, 59.999999, 10_800.5]))
        row = record | {
            "lpep_pickup_datetime": rng.choice([start] * 9 + [None]),
            "lpep_dropoff_datetime": rng.choice([end] * 9 + [None]),
            "passenger_count": record["passenger_count"] or 0.0,
            "extra": record["extra"] or 0.0,
        }
        for name in ("store_and_fwd_flag", "rate_type", "payment_type"):
            row[name] = rng.choice([0, 1, 2, 50, None])
        for name in ("pu_location", "do_location"):
            row[name] = rng.choice([*range(22), 1, 1, 17, 17, None])
        del row["vendor"], row["trip_type"], row["congestion_surcharge"]
        column_order = [name for name in TRIP_SCHEMA.names if name in row]
        booking_field = {"ordered_through_phone_or_app": rng.choice([0, 1, 2, None])}
        rows.append({name: row[name] for name in column_order} | booking_field)
    return rows + rows[:20]


def _build_geocode_cache():
    points = [*POINTS, POINTS[0], (None, 44.6), (NAN, NAN), (None, None)]
    cities = [HOT_LOCATION, *LOCATIONS[10:18], "Unknown,NV"]
    entries = [*zip(cities, points, strict=True), ("Unused,Entry", POINTS[0])]
    return [
        {"city": city, "longitude": lon, "latitude": lat}
        for city, (lon, lat) in entries
    ]


def _generate_response_body(rng):
    hits = [
        {"latitude": lat, "longitude": lon, "label": "a ] b"} for lon, lat in POINTS
    ]
    hits += [
        {"longitude": "-31.4", "latitude": 44.6},
        {"Longitude": -31.4, "latitude": 44.6},
    ]
    hits += [[], None]
    body = json.dumps({"data": rng.choices(hits, k=rng.randrange(4))})
    malformed_bodies = [
        body[:-1],
        body + " x",
        f"{body},{body}",
        f"[{body}]",
        json.dumps(body),
        "",
        None,
    ]
    wrong_schema_bodies = [
        json.dumps({"data": hits[0]}),
        json.dumps({"Data": hits}),
        "null",
        "{}",
    ]
    return (
        f" {body}\n"
        if rng.random() < 0.7
        else rng.choice(malformed_bodies + wrong_schema_bodies)
    )


def _generate_geocoder_responses(rng):
    queries = [
        address.replace(" ", "%20").replace("/", ",")
        for address in [*LOCATIONS[:-1], "West,New A"]
    ]
    return [
        {
            "reply_id": reply_id,
            "query_text": rng.choice(queries),
            "requested_at": rng.choice(START_TIMES),
            "http_status": rng.choice([200, 200, 200, 500, None]),
            "body": _generate_response_body(rng),
        }
        for reply_id in rng.sample(range(1000), 200)
    ]


def _build_wide_csv_lines():
    """Build a header, one record in two formats, two other records, and four invalid lines."""
    lines = [
        "\ufeffToll,Vendor,Offset,Fare Amount,Weekend,Sent.At,Blank",
        "-1.5,Acme,-3,7,-2,13/01/2024 08:00 PM,",
        '"-1.50",Acme,-003,7.0,-2,13/01/2024 08:00 PM,NA',
        f"1e3,Acme,{2**62 + 1},-7,,02/01/2024 12:30 AM,",
        f".5,Acme,+{2**62 + 2},7,4,2024-01-02 10:00,",
        "",
        "text,Acme,text,free,text,text,text",
        "text,Acme,text",
        'text,Ac"me,text,7,text,text,text',
    ]
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 3)
    ][::-1]


def _build_drifted_archive(archive):
    """Return a copy of the archive with missing, duplicated, modified and backdated rows."""
    modified_rows = [row | {"tip_amount": 99.0} for row in archive[40:43]]
    backdated_row = archive[43] | {"lpep_pickup_datetime": datetime(2001, 1, 1)}
    return [
        *archive[:30],
        *modified_rows,
        backdated_row,
        *archive[44:],
        *archive[60:63],
    ]


def write_all(output_dir, seed=0):
    rng = random.Random(seed)
    raw_trips = _generate_trips(rng, 300)
    response_schema = pa.schema(
        {
            "reply_id": pa.int64(),
            "query_text": pa.string(),
            "requested_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )
    tables = {
        "raw_trips": (
            [r for _, r in raw_trips + raw_trips[:1] * 300],
            to_arrow_schema(TRIP_SCHEMA),
        ),
        "trip_arrivals": (
            _generate_arrivals(rng, raw_trips),
            to_arrow_schema(ARRIVAL_SCHEMA),
        ),
        "trip_csv_lines": (_generate_csv_lines(rng), None),
        "coded_trips": (_generate_archive(rng), None),
        "saved_codes": (_build_category_codes(), to_arrow_schema(CODE_SCHEMA)),
        "gps_cache": (_build_geocode_cache(), to_arrow_schema(GAZETTEER_SCHEMA)),
        "geocoder_replies": (_generate_geocoder_responses(rng), response_schema),
        "wide_csv_lines": (_build_wide_csv_lines(), None),
    }
    tables["loaded_trips"] = (_build_drifted_archive(tables["coded_trips"][0]), None)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
