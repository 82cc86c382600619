"""Fixed, positional layouts of the delivered files.

Delivered files carry no header: field order alone gives a value its column.
Each layout entry is ``(column, declared width, suppressed)``; the width is
used by the fixed-width parser and the flag marks personal fields that a
suppressed voter delivers blank.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Registration layout: the 38 delivered fields in file order, with their
# declared widths and whether the field is blanked for suppressed voters.
REGISTRATION_LAYOUT = [
    ("county_code", 3, False),
    ("voter_id", 10, False),
    ("name_last", 30, True),
    ("name_suffix", 5, True),
    ("name_first", 30, True),
    ("name_middle", 30, True),
    ("is_suppressed", 1, True),
    ("res_address1", 50, True),
    ("res_address2", 40, True),
    ("res_city", 40, True),
    ("res_state", 2, True),
    ("res_zipcode", 10, True),
    ("mail_address1", 40, True),
    ("mail_address2", 40, True),
    ("mail_address3", 40, True),
    ("mail_city", 40, True),
    ("mail_state", 2, True),
    ("mail_zipcode", 12, True),
    ("mail_country", 40, True),
    ("gender", 1, False),
    ("race", 1, False),
    ("birth_date", 10, True),
    ("registration_date", 10, False),
    ("party_affiliation", 3, False),
    ("precinct", 6, False),
    ("precinct_group", 3, False),
    ("precinct_split", 6, False),
    ("precinct_suffix", 3, False),
    ("voter_status", 3, False),
    ("cong_dist", 3, False),
    ("house_dist", 3, False),
    ("senate_dist", 3, False),
    ("county_comm_dist", 3, False),
    ("school_brd_dist", 2, False),
    ("day_phone_area_code", 3, True),
    ("day_phone_number", 7, True),
    ("day_phone_ext", 4, True),
    ("email", 100, True),
]

# History layout: the 5 delivered fields in file order with declared widths.
HISTORY_LAYOUT = [
    ("county_code", 3, False),
    ("voter_id", 10, False),
    ("election_date", 10, False),
    ("election_type", 10, False),
    ("history_code", 1, False),
]

REGISTRATION_FIELDS = [name for name, _, _ in REGISTRATION_LAYOUT]
HISTORY_FIELDS = [name for name, _, _ in HISTORY_LAYOUT]

# Stored snapshot tables add the load stamp and provenance.
ROLL_COLUMNS = REGISTRATION_FIELDS + ["extract_date", "snapshot_file", "loaded_at"]
HISTORY_COLUMNS = HISTORY_FIELDS + ["extract_date", "snapshot_file", "loaded_at"]

# Master tables keep the stamp and the snapshot file a row came from.
VOTER_MASTER_COLUMNS = REGISTRATION_FIELDS + ["extract_date", "snapshot_file"]
HISTORY_MASTER_COLUMNS = HISTORY_FIELDS + ["extract_date", "snapshot_file"]

# Span tables: key columns, then attributes taken from the earliest row.
PERSON_KEY = ["voter_id", "name_first", "name_last", "birth_date"]
PERSON_COLUMNS = [
    "voter_id", "name_last", "name_suffix", "name_first", "name_middle",
    "gender", "race", "birth_date", "registration_date", "party_affiliation",
    "day_phone_area_code", "day_phone_number", "day_phone_ext", "voter_status",
]
PERSON_ATTRS = [c for c in PERSON_COLUMNS if c not in PERSON_KEY]

ADDRESS_KEY = ["voter_id", "address1", "address2", "city", "state", "zipcode"]
ADDRESS_COLUMNS = ["voter_id", "address_type", "address1", "address2", "city", "state", "zipcode"]

DISTRICT_KEY = ["voter_id", "precinct", "precinct_group", "precinct_split"]
DISTRICT_ATTRS = [
    "precinct_suffix", "cong_dist", "house_dist", "senate_dist",
    "county_comm_dist", "school_brd_dist",
]
DISTRICT_COLUMNS = DISTRICT_KEY + DISTRICT_ATTRS

# Address occupancy counts and their ZIP roll-up.
ADDRESS_COUNT_COLUMNS = [
    "instances", "address1", "address2", "address3", "city", "state",
    "zipcode", "country", "minvoterid", "maxvoterid",
]
ZIP_ROLLUP_COLUMNS = ["instances", "city", "state", "zipcode", "country", "minvoterid", "maxvoterid"]

# Mailing list columns.
ADDRESS_LIST_COLUMNS = ["res_address", "res_address1", "res_city", "res_state", "res_zipcode"]


def layout_schema(layout) -> T.StructType:
    """A ``StructType`` of string fields carrying width and suppression metadata."""
    return T.StructType(
        [
            T.StructField(name, T.StringType(), True, {"width": width, "suppressed": suppressed})
            for name, width, suppressed in layout
        ]
    )


REGISTRATION_SCHEMA = layout_schema(REGISTRATION_LAYOUT)
HISTORY_SCHEMA = layout_schema(HISTORY_LAYOUT)
