"""Flow-table schema, export header names and the column roles the reports use.

Everything here is static metadata: no function in this module touches data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Typed flow records, in table order: (column name, Spark SQL type).
FLOW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("file_id", "bigint"),
    ("row_idx", "int"),
    ("flow_id", "string"),
    ("src_ip", "string"),
    ("src_port", "int"),
    ("dst_ip", "string"),
    ("dst_port", "int"),
    ("protocol", "int"),
    ("flow_start", "timestamp"),
    ("flow_duration", "bigint"),
    ("tot_fwd_pkts", "int"),
    ("tot_bwd_pkts", "int"),
    ("totlen_fwd_pkts", "bigint"),
    ("totlen_bwd_pkts", "bigint"),
    ("flow_byts_s", "double"),
    ("flow_pkts_s", "double"),
    ("fwd_pkt_len_mean", "double"),
    ("bwd_pkt_len_mean", "double"),
    ("flow_iat_mean", "double"),
    ("syn_flag_cnt", "int"),
    ("label", "string"),
)

# The documented CSV export header, in order, with the flow column each name maps to.
# "Unnamed: 0" is the export row index; files exported without an index omit it.
EXPORT_HEADER: tuple[tuple[str, str], ...] = (
    ("Unnamed: 0", "row_idx"),
    ("Flow ID", "flow_id"),
    ("Src IP", "src_ip"),
    ("Src Port", "src_port"),
    ("Dst IP", "dst_ip"),
    ("Dst Port", "dst_port"),
    ("Protocol", "protocol"),
    ("Timestamp", "flow_start"),
    ("Flow Duration", "flow_duration"),
    ("Tot Fwd Pkts", "tot_fwd_pkts"),
    ("Tot Bwd Pkts", "tot_bwd_pkts"),
    ("TotLen Fwd Pkts", "totlen_fwd_pkts"),
    ("TotLen Bwd Pkts", "totlen_bwd_pkts"),
    ("Flow Byts/s", "flow_byts_s"),
    ("Flow Pkts/s", "flow_pkts_s"),
    ("Fwd Pkt Len Mean", "fwd_pkt_len_mean"),
    ("Bwd Pkt Len Mean", "bwd_pkt_len_mean"),
    ("Flow IAT Mean", "flow_iat_mean"),
    ("SYN Flag Cnt", "syn_flag_cnt"),
    ("Label", "label"),
)

# Columns that identify an export row rather than describe the flow.
ID_COLUMNS: tuple[str, ...] = ("row_idx", "flow_id")
# Bronze drops the export file, the export index and the flow id.
NON_FEATURE_COLUMNS: tuple[str, ...] = ("file_id", "row_idx", "flow_id")

ATTACK_LABEL = "ddos"
BENIGN_LABEL = "Benign"

_TYPE_OBJECTS = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def struct_of(columns: tuple[tuple[str, str], ...] | list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for (name, sql type) pairs."""
    return T.StructType([T.StructField(n, _TYPE_OBJECTS[t], True) for n, t in columns])


FLOW_SCHEMA = struct_of(FLOW_COLUMNS)
BRONZE_COLUMNS = tuple((n, t) for n, t in FLOW_COLUMNS if n not in NON_FEATURE_COLUMNS)
BRONZE_SCHEMA = struct_of(BRONZE_COLUMNS)
DOUBLE_COLUMNS = tuple(n for n, t in FLOW_COLUMNS if t == "double")


def column_type(name: str) -> str:
    """The SQL type of a flow column."""
    return dict(FLOW_COLUMNS)[name]


@dataclass(frozen=True)
class ColumnRoles:
    """Which input column plays each role in the reports.

    The defaults name the flow-table columns; a caller with other column names
    (for example a CSV read with its original header) passes its own.
    """

    label: str = "label"
    src_ip: str = "src_ip"
    dst_port: str = "dst_port"
    fwd_pkts: str = "tot_fwd_pkts"
    bwd_pkts: str = "tot_bwd_pkts"
    flow_duration: str = "flow_duration"
    attack_label: str = ATTACK_LABEL

    def as_dict(self) -> dict[str, str]:
        return {
            "label": self.label,
            "src_ip": self.src_ip,
            "dst_port": self.dst_port,
            "tot_fwd_pkts": self.fwd_pkts,
            "tot_bwd_pkts": self.bwd_pkts,
            "flow_duration": self.flow_duration,
        }


DEFAULT_ROLES = ColumnRoles()
