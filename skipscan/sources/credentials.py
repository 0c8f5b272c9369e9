"""Connection settings for a SQL database, read from a file so that passwords stay off the command line."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import quote, urlsplit

from pyspark.sql import SparkSession

from skipscan.errors import DumpError
from skipscan.sources.files import Location

try:
    import yaml
except ImportError:
    yaml = None

# Connector/J properties that set the session to UTC, stream results instead of fully buffering them, and read
# TINYINT(1) and YEAR as integers. Spark only finds a driver passed with --jars if its class is specified.
_MYSQL_PROPERTIES = {
    "driver": "com.mysql.cj.jdbc.Driver",
    "connectionTimeZone": "+00:00",
    "forceConnectionTimeZoneToSession": "true",
    "useCursorFetch": "true",
    "tinyInt1isBit": "false",
    "yearIsDateType": "false",
}
# Option aliases accepted by MySQL's Python clients.
_ALIASES = {
    "db": "database",
    "passwd": "password",
    "username": "user",
    "connect_timeout": "connection_timeout",
}
# Python client options mapped to their Connector/J property names.
_JDBC_PROPERTY_NAMES = {
    "collation": "connectionCollation",
    "compress": "useCompression",
    "tls_versions": "tlsVersions",
}
# Python client TLS flags mapped to sslMode values, strictest first.
_TLS_MODES = {
    "ssl_verify_identity": "VERIFY_IDENTITY",
    "ssl_verify_cert": "VERIFY_CA",
    "ssl_disabled": "DISABLED",
}
# Python client options that have no effect on a dump, whose session is always in UTC.
_IGNORED_OPTIONS = "autocommit buffered get_warnings raise_on_warnings time_zone use_pure use_unicode".split()
# Suggested workarounds for options that cannot be translated.
_UNSUPPORTED_OPTION_HINTS = {
    "ssl_ca": "import the file into a Java key store and give trustCertificateKeyStoreUrl",
    "ssl_cert": "import certificate and key into a Java key store and give clientCertificateKeyStoreUrl",
    "ssl_key": "import certificate and key into a Java key store and give clientCertificateKeyStoreUrl",
    "unix_socket": "give a host and port, which executors can reach",
}


@dataclass(frozen=True)
class Credentials:
    """A JDBC URL and its connection properties. Both are excluded from ``repr`` because they may contain a password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Credentials:
        """Build credentials from a JDBC ``url``, or from a MySQL ``host``, ``port`` and ``database``.

        All other settings become connection properties. For MySQL, Python client options are translated to
        Connector/J properties, and unsupported ones raise ``DumpError``.
        """
        non_null_settings = {
            name: value for name, value in settings.items() if value is not None
        }
        properties = {
            _ALIASES.get(name, name): _format_property_value(value)
            for name, value in non_null_settings.items()
        }
        if "url" in properties:
            url = properties.pop("url")
        else:
            host = properties.pop("host", "localhost")
            port = properties.pop("port", "3306")
            url = f"jdbc:mysql://{host}:{port}/{quote(properties.pop('database', ''))}"
        return cls(
            url,
            (
                _to_connector_j_properties(properties)
                if url.startswith("jdbc:mysql:")
                else properties
            ),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Credentials:
        """Load credentials from a JSON or YAML file. A path without a URI scheme is treated as local."""
        text = (
            Location(spark, path).read_text()
            if urlsplit(path).scheme
            else Path(path).read_text(encoding="utf-8")
        )
        settings = _parse_settings(text)
        if not isinstance(settings, dict):
            raise DumpError(
                f"{path} must hold a JSON object or, if PyYAML is installed, a YAML mapping"
            )
        return cls.from_settings(settings)


def _format_property_value(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(str, value))
    return str(value).lower() if isinstance(value, bool) else str(value)


def _to_connector_j_properties(settings: Mapping[str, str]) -> dict[str, str]:
    """Translate Python client options to Connector/J properties, rejecting unsupported ones.

    Connector/J ignores unknown properties, so passing them through could silently skip a requested check.
    """
    properties = {
        _JDBC_PROPERTY_NAMES.get(name, name): value
        for name, value in settings.items()
        if name not in _IGNORED_OPTIONS
    }
    tls_modes = [
        mode
        for name, mode in _TLS_MODES.items()
        if properties.pop(name, "0").lower() not in ("0", "false")
    ]
    if tls_modes and (
        properties.setdefault("sslMode", tls_modes[0]) != tls_modes[0]
        or "DISABLED" in tls_modes[1:]
    ):
        raise DumpError("the TLS settings contradict one another")
    if properties.get("connection_timeout", "").isdecimal():
        properties["connectTimeout"] = str(
            1_000 * int(properties.pop("connection_timeout"))
        )
    if properties.get("charset", "").lower().startswith("utf8"):
        del properties["charset"]
    for name in sorted(properties):
        if name.islower() and name not in ("driver", "fetchsize", "password", "user"):
            hint = _UNSUPPORTED_OPTION_HINTS.get(
                name, "give the Connector/J property that does the same"
            )
            raise DumpError(
                f"the connection setting {name!r} cannot be honoured; {hint}"
            )
    return {**_MYSQL_PROPERTIES, **properties}


def _parse_settings(text: str) -> object:
    """Parse JSON or YAML, or return None. Parser errors are suppressed because they could leak the password."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        if yaml is None:
            return None
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError:
        return None
