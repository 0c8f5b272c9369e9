"""Tests for dumps from a SQL database, using embedded Derby, which ships with Spark and needs no server."""

import json
import shutil
import subprocess
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from skipscan.cli import main
from skipscan.errors import DumpError
from skipscan.jobs.steps import (
    run_add_column,
    run_chain,
    run_fetch_rows,
    run_first_column,
)
from skipscan.operators.chunks import Chunking
from skipscan.sources.credentials import Credentials
from tests.support import read_chunk_lines, write_lines

NOON = datetime(2024, 5, 6, 12, 0, 0, 250)
ROWS = [
    (1, -7, NOON),
    (2, -7, NOON),
    (3, -7, None),
    (4, None, NOON),
    (5, 0, datetime(1969, 12, 31)),
    (6, 9, NOON),
]


def insert(database, row_id, device, timestamp):
    device = "NULL" if device is None else device
    timestamp = "NULL" if timestamp is None else f"'{timestamp}'"
    database.execute(
        f'INSERT INTO "Event log" ("id", "device", "at") VALUES ({row_id}, {device}, {timestamp})'
    )


@pytest.fixture
def database(spark, tmp_path):
    """Yield a fresh database with an ``Event log`` table, exposing ``execute`` and a ``credentials`` file path."""
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    credentials_path = tmp_path / "database.json"
    credentials_path.write_text(json.dumps({"url": url}))
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        database = SimpleNamespace(
            execute=connection.createStatement().execute,
            credentials=str(credentials_path),
        )
        database.execute("""
            CREATE TABLE "Event log" ("id" INT, "device" BIGINT, "at" TIMESTAMP, "day" DATE DEFAULT '2024-05-06',
                                      "price" DECIMAL(6, 2) DEFAULT 1.5, "code" VARCHAR(9) DEFAULT 'ok',
                                      "level" DOUBLE)""")
        database.execute('CREATE INDEX "ix" ON "Event log" ("device", "at")')
        for row in ROWS:
            insert(database, *row)
        yield database


def test_cli_accepts_credentials_file(spark, database, tmp_path):
    arguments = [
        "chain",
        "-c",
        database.credentials,
        "-t",
        "Event log",
        "--columns",
        "device",
        "at",
        "-p",
        "2",
    ]
    assert (
        main(
            [*arguments, "--pin", "id", "-f", "at < 1970", "-o", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert read_chunk_lines(tmp_path / "out" / "step-2") == {
        "0": ['{"at":"1969-12-31T00:00:00","device":0}']
    }


def test_mysql_settings_build_jdbc_url_with_utc_timezone(spark, tmp_path):
    # The host, user and password are dummy test values.
    write_lines(
        tmp_path / "login.yaml",
        "host: db.example",
        "db: meters",
        "user: reader",
        "password: 1234",
    )
    credentials = Credentials.from_file(spark, str(tmp_path / "login.yaml"))
    assert credentials.url == "jdbc:mysql://db.example:3306/meters"
    expected = {"user": "reader", "password": "1234", "connectionTimeZone": "+00:00"}
    assert expected.items() < credentials.properties.items()
    assert "1234" not in repr(credentials)


@pytest.mark.parametrize(
    ("settings", "properties"),
    [
        (
            {"ssl_verify_cert": True, "ssl_verify_identity": False, "use_pure": True},
            {"sslMode": "VERIFY_CA"},
        ),
        (
            {"ssl_verify_cert": True, "ssl_verify_identity": True},
            {"sslMode": "VERIFY_IDENTITY"},
        ),
        ({"ssl_disabled": True, "charset": "utf8mb4"}, {"sslMode": "DISABLED"}),
        (
            {"connect_timeout": 5, "tcpKeepAlive": True},
            {"connectTimeout": "5000", "tcpKeepAlive": "true"},
        ),
    ],
)
def test_python_client_settings_map_to_jdbc_properties(settings, properties):
    assert (
        Credentials.from_settings(settings).properties
        == Credentials.from_settings({}).properties | properties
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"ssl_ca": "ca.pem"},
        {"unix_socket": "db"},
        {"charset": "latin1"},
        {"ssl_verify_cert": 1, "ssl_disabled": 1},
    ],
)
def test_rejects_unsupported_settings(settings):
    with pytest.raises(DumpError):
        Credentials.from_settings(settings)


def test_credentials_parse_error_does_not_leak_file_contents(spark, tmp_path):
    write_lines(tmp_path / "login.yaml", "password: 'made-up-for-the-test")
    with pytest.raises(DumpError) as exc_info:
        Credentials.from_file(spark, str(tmp_path / "login.yaml"))
    assert "made-up" not in str(exc_info.value)
    assert exc_info.value.__context__ is None
