"""Hand-built log and catalogue rows with the awkward cases of the load.

All names, places and ids are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PLAY_LOG_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId bigint, song string, status int, ts bigint, userAgent string, "
    "userId string, log_file string"
)

CATALOG_SCHEMA = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year int"
)

SONGS = [
    # song_id, title, artist_id, artist_name, duration, year, location, lat, lon
    ("SO1", "Alpha", "AR1", "Ann", 152.92036, 0, "", None, None),
    ("SO1", "Alpha", "AR1", "Ann", 152.92036, 0, "", None, None),
    ("SO2", "Beta", "AR1", "Ann", 200.5, 1999, "", None, None),
    ("SO3", "Gamma", "AR2", "Bo", 288.9922, 2004, "Oslo", 59.91, 10.75),
    (None, "Delta", None, "Cy", 100.0, 0, None, None, None),
]

USERS = {
    "1": ("Ana", "Reed", "F", 11, "X, CA", '"agent one"'),
    "2": ("Ben", "Stone", "M", 22, "Y, NY", '"agent two"'),
    "": (None, None, None, 33, None, None),
    "3": ("Cy", "Moss", "M", 44, "Z, TX", '"agent three"'),
}

EVENTS = [
    # ts, userId, page, level, song, artist, length
    (1541121934796, "1", "NextSong", "free", "Alpha", "Ann", 152.92036),
    (1541121934796, "1", "NextSong", "free", "Alpha", "Ann", 152.92036),
    (1541289600000, "1", "NextSong", "paid", "Beta", "Ann", 200.5),
    (1541289601000, "1", "NextSong", "paid", "Alpha", "Ann", 152.92036),
    (1546214400000, "1", "Home", "free", None, None, None),
    (1546214400000, "2", "NextSong", "paid", "Gamma", "Bo", 288.9922),
    (1546214401000, "2", "NextSong", "paid", "Gamma", "Bo", 288.9923),
    (1541289600000, "", "NextSong", "paid", "Delta", "Cy", 100.0),
    (1541289602000, "3", "NextSong", "free", "alpha", "Ann", 152.92036),
    (1541289602000, "3", "NextSong", "paid", "Omega", "Ann", 1.0),
]


def catalog_rows():
    return [
        (1, aid, lat, lon, loc, name, sid, title, dur, year)
        for sid, title, aid, name, dur, year, loc, lat, lon in SONGS
    ]


def log_rows(events=EVENTS):
    out = []
    for i, (ts, uid, page, level, song, artist, length) in enumerate(events):
        first, last, gender, session, loc, agent = USERS[uid]
        out.append(
            (
                artist,
                "Logged In" if uid else "Logged Out",
                first,
                gender,
                i,
                last,
                length,
                level,
                loc,
                "PUT",
                page,
                1500000000000.0 if uid else None,
                session,
                song,
                200,
                ts,
                agent,
                uid,
                "log_data/2018/11/2018-11-05-events-0000.json",
            )
        )
    return out


def play_log(spark: SparkSession, events=EVENTS):
    return spark.createDataFrame(log_rows(events), PLAY_LOG_SCHEMA)


def song_catalog(spark: SparkSession):
    return spark.createDataFrame(catalog_rows(), CATALOG_SCHEMA)
