"""Tests for entity resolution. All names, tax IDs, numbers and addresses are fictitious."""

from datetime import date

from retailmart.identity import golden
from retailmart.identity.duplicates import party_identity_clusters, similar_party_names
from tests.building import multiset, values


def collect_duplicate_groups(df, cluster_col):
    members = {}
    for row in df.collect():
        members.setdefault((row.tenant, row[cluster_col]), set()).add(row.iclis)
    return sorted(sorted(group) for group in members.values() if len(group) > 1)


def test_similar_names_use_character_edit_distance_within_city(spark, tables):
    people = [
        ("1", "João Sá", "Lagoa"),
        ("1", "Joana Sá", "Lagoa"),
        ("2", " JOAO SA ", " lagoa"),
        ("3", "joão sá", "LAGOA"),
        ("4", "João Sá", "Serra"),
        ("5", "João Sá", None),
    ]
    source = tables(
        parties=[dict(zip(("iclis", "rclis", "cidas"), row)) for row in people]
    )
    assert values(
        similar_party_names(spark, source), "code_a", "code_b", "distance"
    ) == multiset(("1", "2", 2), ("1", "3", 0), ("2", "3", 2))


def test_clusters_link_identifiers_transitively_and_ignore_placeholders(spark, tables):
    linked = [
        {"iclis": "1", "cpfs": "1.2-3"},
        {"iclis": "2", "cpfs": "123"},
        {"iclis": "2", "emails": " Ana@Mail.example"},
        {"iclis": "3", "emails": "ana@mail.example"},
        {"iclis": "4", "cpfs": "123", "tenant": "B"},
    ]
    at_limit = [
        {"iclis": f"T{n}", "cpfs": "10", "emails": "none"} for n in range(10)
    ] * 2
    over_limit = [{"iclis": f"E{n}", "cpfs": "11", "emails": "none"} for n in range(11)]
    result_df = party_identity_clusters(
        spark, tables(parties=linked + at_limit + over_limit)
    )
    assert collect_duplicate_groups(result_df, "cluster_code") == [
        ["1", "2", "3"],
        [f"T{n}" for n in range(10)],
    ]


def test_golden_records_merge_duplicates_but_not_household_members(spark, tables):
    household = {
        "faxs": "555-01",
        "emails": "casa@mail.example",
        "ceps": "1",
        "nums": "2",
    }
    original = {
        "rclis": "Maria Souza",
        "dataincs": "2020-01-01",
        "dtalts": "2020-01-01",
    }
    duplicate = {
        "rclis": "Mraia Souza",
        "dataincs": "2023-01-01",
        "dtalts": "2023-01-01",
    }
    birth_date = {"nascs": "1980-05-06"}
    parties = [
        {
            "iclis": "2",
            **original,
            **household,
            **birth_date,
            "endes": "Old St",
            "cpfs": "12",
        },
        {"iclis": "1", **duplicate, "faxs": "55501", **birth_date, "endes": "New St"},
        {
            "iclis": "1",
            "dtalts": "2024-01-01",
            "cpfs": "000.000",
            "nascs": "1900-01-01",
        },
        {"iclis": "3", "rclis": "Pedro Souza", **household, "nascs": "1979-01-02"},
    ]
    golden_df = golden.golden_party_records(spark, tables(parties=parties))
    columns = (
        "person_code",
        "members",
        "name",
        "tax_id",
        "birth_date",
        "endes",
        "nums",
    )
    assert values(golden_df, *columns) == multiset(
        ("1", 2, "Maria Souza", "12", date(1980, 5, 6), "New St", None),
        ("3", 1, "Pedro Souza", None, date(1979, 1, 2), None, "2"),
    )


def test_crosswalk_does_not_match_on_placeholders(spark, tables):
    placeholders = {
        "emails": "none@mail.example",
        "faxs": "999",
        "nascs": "1900-01-01",
        "cpfs": "000",
    }
    parties = [
        {"iclis": str(code), "rclis": "Maria Souza", **placeholders}
        for code in range(11)
    ]
    assert (
        collect_duplicate_groups(
            golden.party_crosswalk(spark, tables(parties=parties)), "person_code"
        )
        == []
    )


def test_crosswalk_matches_hand_labelled_clusters(spark, tables):
    columns = ("rclis", "cpfs", "nascs", "faxs", "emails", "ceps")
    people = {
        "mother": [
            ("Ana Lima", "901.1", "1950-01-01", None, None, "10"),
            ("ANA LIMA", None, "1950-01-01", "555-1", None, "10"),
            ("Aan Lima", "9011", None, None, None, None),
        ],
        "daughter": [
            ("Ana Lima", "902.2", "1985-06-06", None, None, "10"),
            ("Ana Lima Prado", "9022", None, "555-2", None, "20"),
        ],
        "either": [("Ana Lima", None, None, None, None, "10")],
        "mover": [
            ("Rui Reis", None, "1970-02-02", "555-3", "rui@mail.example", "30"),
            ("Ruy Reis", None, "1970-02-02", None, "RUI@mail.example", "40"),
            ("Rui Ries", "903.3", None, "5553", None, "50"),
        ],
        "mistyped": [
            ("Caio Melo", "906.6", "1961-07-07", None, "caio@mail.example", "80"),
            ("Ciao Melo", "960.6", "1961-07-07", None, "caio@mail.example", "90"),
            ("Caio Melo", "9606", None, None, None, None),
        ],
        "namesake": [("Rui Reis", None, None, None, None, "60")],
        "twin": [
            ("Eva Dias", "904.4", "2000-03-03", "555-4", "dias@mail.example", "70")
        ],
        "other twin": [
            ("Luiza Dias", "905.5", "2000-03-03", "555-4", "dias@mail.example", "70")
        ],
        "on a twin's tax id": [("Leo Dias", "904.4", "1998-04-04", None, None, "70")],
    }
    codes = {
        label: [f"{label} {n}".upper() for n in range(len(rows))]
        for label, rows in people.items()
    }
    parties = [
        dict(zip(columns, row), iclis=code, nums="1")
        for label in people
        for code, row in zip(codes[label], people[label])
    ]
    actual = collect_duplicate_groups(
        golden.party_crosswalk(spark, tables(parties=parties)), "person_code"
    )
    assert actual == sorted(group for group in codes.values() if len(group) > 1)


def test_large_duplicate_group_yields_one_complete_golden_record(spark, tables):
    person = {"cpfs": "12", "emails": "ana@mail.example", "nascs": "1980-05-06"}
    parties = [
        {
            "tenant": tenant,
            "iclis": str(code),
            "rclis": "Ana Lima" + "a" * (code % 20),
            **person,
        }
        for tenant, record_count in {"A": 11, "B": 1000}.items()
        for code in range(record_count)
    ]
    golden_df = golden.golden_party_records(spark, tables(parties=parties))
    assert values(golden_df, "members", "tax_id", "email") == multiset(
        (11, "12", "ana@mail.example"), (1000, "12", "ana@mail.example")
    )
