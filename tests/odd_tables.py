"""Small synthetic tables covering the edge cases their schemas allow, including deliberately invalid data.

Keys are skewed: a third of the rows share one patient, hospital, doctor, admission or file. The data includes
tied timestamps and billing amounts, negative ids, orphaned foreign keys, and text that is padded, quoted,
Unicode-decomposed or unparseable.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at, change, record, stay
from wardlight.schema import ADMISSION, RAW_FIELDS

NAMES = ["Hill", "hill", "Hill ", " ", 'St. "Ann", East', "back\\slash", "two\nlines"]
NAMES += ["Café", "Cafe\u0301", "病院", "😀", "～"]
TYPES = [
    "Emergency",
    "Emergency",
    "Elective",
    "Elective",
    "Routine",
    "emergency",
    "nan",
    "",
]
RESULTS = [
    "Normal",
    "Abnormal",
    "Abnormal",
    "Inconclusive",
    "abnormal",
    "Abnormal ",
    "",
    "nan",
    "see\r\nnote",
]
MISSING_VALUES = [None, "", "NA", "N/A", "NULL", "NaN", "None"]
NUMBERS = [
    "45",
    " 45 ",
    "+45.0",
    "045",
    "-1",
    "-0",
    "45.5",
    "4e1",
    ".5",
    "5.",
    "2147483648",
    "٤٥",
    "45\n",
    "214B",
]
BILLING_AMOUNTS = [
    "0",
    "-5",
    "0.004",
    "0.005",
    "1.005",
    " 7 ",
    "9999999999.994",
    "9999999999.995",
    "-99999999999",
    "$1,250.00",
]
DATES = [
    "2024-02-29",
    " 2024-03-10T02:30:00 ",
    "1969-12-31 23:59:59",
    "2023-02-29",
    "2024-1-5",
    "2024-01-01 24:00:00",
]

EXTRACTS = {
    "plain.csv": [
        "Hospital,Doctor,Date of Admission,Discharge Date,Bill,Age",
        '"Hill, ""East""",Dee,2024-01-01,2024-01-03 10:00:00,1.005,45.5',
        '"two\nlines",,2024-01-02,,-1.005,forty',
        ",,,,,",
        "Hill,Dee,2024-02-30,,5,1",
        "Hill,Dee,2024-01-01,NA,5,1",
        "Hill,Dee,2024-01-01,,99999999999,1",
        "",
        "too,short",
        'Hill,"open quote,2024-01-01,,5,1',
        'Hi"ll,Dee,2024-01-01,,5,1',
        '"Hill" ,Dee,2024-01-01,,5,1',
        *["back\\slash,Dee,2024-01-01,,5,1"] * 20,
    ],
    "rivals.csv": [
        "Facility,\tHOSPITAL\u00a0,Visit Date,Date,Age,AGE ,Blood  Type,,",
        "a,b,2024-01-01,2024-05-05,1,2,O+,,",
    ],
    "keys.csv": [
        "hospital_key,doctor_name,doctor_key,date,type",
        "7,,8,2024-01-01,",
        ",,,2024-01-01,Routine",
    ],
    "only_date.csv": ["Date", "2024-01-01", '""', ""],
    "undated.csv": ["Hospital,Admitted", "Hill,2024-01-01"],
    "bad_header.csv": ['Date,"Bill', "2024-01-01,5", ""],
    "blank_header.csv": ["", "2024-01-01", "2024-01-01,5"],
    "header_only.csv": ["Date,Payer"],
}


def build_edge_case_tables():
    rng = random.Random(7)
    patients = _generate_patients(rng)
    lookup_rows = [
        *enumerate(NAMES, 1),
        (13, ""),
        (14, "Hill"),
        (-3, "Hospital 99"),
        (50, "Never used"),
    ]
    admissions = [
        stay(3 * i - 20, **_generate_admission_values(rng)) for i in range(300)
    ]
    admissions += [
        row | {"admission_id": row["admission_id"] + 1} for row in admissions[:15]
    ]
    admission_ids = [row["admission_id"] for row in admissions] + [5000, 5001]
    lines = [
        (file, 2 * i + 3, text)
        for file, file_lines in EXTRACTS.items()
        for i, text in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return {
        **dict.fromkeys(
            (
                "doctor",
                "hospital",
                "insurance_provider",
                "medical_condition",
                "medication",
            ),
            lookup_rows,
        ),
        "patient": patients,
        "admission": rng.sample(admissions, len(admissions)),
        "test_result": [
            (2 * i, _skewed_choice(rng, admission_ids), rng.choice(RESULTS))
            for i in range(400)
        ],
        "raw_admissions": _generate_raw_records(rng, patients),
        "admission_changes": _generate_changes(rng, admission_ids[:25] + [5000, 5001]),
        "extract_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "dashboard_filters": _generate_dashboard_filters(),
    }


def _skewed_choice(rng, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_patients(rng):
    names = ["Ann Ash", "ANN  ASH ", "Ann\u00a0Ash", "Ann Ashe", "Anne Ashe", "Nan Ash"]
    names += ["Zoë", "Zoe\u0308", "Zoe", "Z", " "]
    ages = [0, 17, 18, 19, 34, 35, 49, 50, 64, 65, 100]
    return [
        (
            patient_id,
            rng.choice(names),
            rng.choice(ages),
            rng.choice(["Female", "Female", "female"]),
            "A+",
        )
        for patient_id in range(-2, 70)
    ]


def _generate_admission_values(rng):
    admitted_at = at(
        _skewed_choice(
            rng, [0, 30, 59, 181, 182, 365, -365, -366, *range(-200, 200, 15)]
        )
    )
    admitted_at += rng.choice(
        [timedelta(0), timedelta(0), timedelta(hours=1), timedelta(microseconds=-1)]
    )
    length_of_stay = rng.choice(
        [
            None,
            *(timedelta(hours=hours) for hours in (-49, -1, 0, 23, 24, 100, 720, 2000)),
        ]
    )
    foreign_keys = [*range(1, 15), -3, 99]
    return {
        "patient_id": _skewed_choice(rng, [*range(-2, 40), 999]),
        **{
            key: _skewed_choice(rng, foreign_keys)
            for key in ("doctor_id", "hospital_id", "insurance_id", "condition_id")
        },
        "medication_id": rng.choice([None, *foreign_keys]),
        "date_of_admission": admitted_at,
        "discharge_date": (
            None if length_of_stay is None else admitted_at + length_of_stay
        ),
        "room_number": rng.choice([None, 1, 2, 3]),
        "admission_type": rng.choice(TYPES),
        "billing_amount": Decimal(
            _skewed_choice(
                rng, [50_000, 1, 999_999_999_999, *range(40_001, 60_000, 777)]
            )
        )
        / 100,
    }


def _generate_raw_records(rng, patients):
    edge_values = {
        "age": NUMBERS,
        "room_number": NUMBERS,
        "billing_amount": BILLING_AMOUNTS,
    }
    edge_values |= {"date_of_admission": DATES, "discharge_date": DATES}
    edge_values |= dict.fromkeys(
        ("admission_type", "test_results"),
        ["\tNormal\r", "\u00a0a b\u2003", " ", " NA "],
    )
    edge_cases = [
        {field: value}
        for field in RAW_FIELDS
        for value in [*edge_values.get(field, []), *MISSING_VALUES]
    ]
    records = []
    for overrides in [
        *edge_cases,
        dict.fromkeys(RAW_FIELDS) | {"billing_amount": "0.001"},
        *[{}] * 60,
    ]:
        _, name, age, gender, _ = _skewed_choice(rng, patients)
        defaults = {
            "name": name,
            "age": str(age + rng.choice([0, 0, 1])),
            "gender": gender,
        }
        for field in (
            "doctor",
            "hospital",
            "insurance_provider",
            "medical_condition",
            "medication",
        ):
            defaults[field] = _skewed_choice(rng, [*NAMES, "New", "Newer", "none"])
        records.append(defaults | overrides)
    records += [records[-1]] * 100 + records[:40:3]
    source_rows = rng.sample(range(-50, 10**12), len(records))
    files = [f"week{week}.csv" for week in range(40)]
    return [
        record(row, file_name=_skewed_choice(rng, files), **fields)
        for row, fields in zip(source_rows, records)
    ]


def _generate_changes(rng, admission_ids):
    overrides = (
        [{column: None} for column in ADMISSION.attributes]
        + [{"billing_amount": Decimal(0)}]
        + [{}] * 30
    )
    changes = [
        change(
            change_id,
            rng.choice(["I", "U", "U", "U", "D", "D", "u", ""]),
            _skewed_choice(rng, admission_ids),
            day=rng.randrange(4),
            **_generate_admission_values(rng) | rng.choice(overrides),
        )
        for change_id in range(-3, 150)
    ]
    changes += changes[::7]
    return rng.sample(changes, len(changes))


def _generate_dashboard_filters():
    filters = [
        {},
        {"hospitals": [], "doctors": []},
        {"start_date": date(2024, 1, 1), "end_date": date(2024, 1, 1)},
        {
            "start_date": date(2024, 6, 1),
            "end_date": date(2023, 6, 1),
            "admission_types": ["Elective", "Elective"],
        },
        {"start_date": date(2024, 1, 31)},
        {"end_date": date(2023, 12, 31), "insurers": ["Hill", None]},
        {"start_date": date(1900, 1, 1), "end_date": date(9999, 12, 31)},
        {"start_date": date(2030, 1, 1)},
        {"hospitals": ["Hospital 99"]},
        {
            "doctors": ["Dr. 99", "Hill"],
            "hospitals": ["Hill", "Café", None],
            "conditions": ["Hill", ""],
        },
        {"conditions": [None]},
        {"doctors": ["Hill"], "insurers": [None]},
    ]
    return [
        {"filter_id": filter_id, **criteria}
        for filter_id, criteria in enumerate(filters)
    ]
