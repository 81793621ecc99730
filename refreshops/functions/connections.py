"""Derive a data source's type and location from the scanner's connection details."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, size, when

from refreshops.functions import ColumnOrName, column
from refreshops.functions.documents import to_canonical_json, parse_json_object
from refreshops.functions.text import null_if_empty

# Settings that contain a full address, in order of precedence.
ADDRESS_KEYS = ("url", "sharePointSiteUrl", "path")

# All platform-native stores share this type; two settings hold the actual type and location.
EXTENSION = "Extension"
EXTENSION_KIND = "extensionDataSourceKind"
EXTENSION_PATH = "extensionDataSourcePath"


def parse_connection_settings(details: ColumnOrName) -> Column:
    """Parse connection details into a map, or null if they are missing or malformed."""
    return parse_json_object(details, "map<string,string>")


def resolve_source_type(scanned_type: Column, settings: Column) -> Column:
    """Return the source type, resolving the generic extension type to the underlying one."""
    extension_kind = when(
        scanned_type == EXTENSION, null_if_empty(settings[EXTENSION_KIND])
    )
    return coalesce(extension_kind, scanned_type)


def format_source_connection(scanned_type: Column, settings: Column) -> Column:
    """Format a source's location as a readable string, falling back to all settings as JSON."""
    server = null_if_empty(settings["server"])
    database = null_if_empty(settings["database"])
    extension_address = coalesce(
        null_if_empty(settings[EXTENSION_PATH]), settings[EXTENSION_KIND]
    )
    external_address = coalesce(
        *(null_if_empty(settings[key]) for key in ADDRESS_KEYS),
        concat(server, lit(";"), database),
        server,
        when(size(settings) > 0, to_canonical_json(settings)),
    )
    return when(scanned_type == EXTENSION, extension_address).otherwise(
        external_address
    )


def is_sharepoint(datasource_type: ColumnOrName) -> Column:
    """Return whether the source is a SharePoint type. Reads from these sources are throttled."""
    return column(datasource_type).rlike(r"(?i)\Asharepoint")
