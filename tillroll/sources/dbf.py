"""Decode landed dBase III POS files into tables, on the executors.

Input is a binary file listing: ``spark.read.format("binaryFile")`` over the
landing area, or any DataFrame with ``path`` and ``content`` columns. The
landing layout ``.../Branch=<label>/upload_date=<date>/period=<month>/NAME.DBF``
gives every record its Branch, upload date and period; the file name gives
its table (``SDET<MMYY>.DBF`` item lines, ``SLS<MMYY>.DBF`` bills, and the five
dimension files).

Decoding follows the public dBase III layout: a 32-byte header (record count
at bytes 4-7, header length at 8-9, record length at 10-11, all
little-endian; language driver at byte 29), 32-byte field descriptors ending
with 0x0D, then fixed-width records whose first byte is ``*`` when deleted.
Each file's own descriptors are read, so field order and extra fields may
differ between branches; fields bind by name. Records are sliced by column
with NumPy and converted with pyarrow, one Arrow batch per chunk of records,
so Python work is per column, not per record.

Types: ``N``/``F`` with decimals -> decimal(18,2), without -> bigint; ``D`` ->
date; blank numbers and dates -> null; ``C`` -> text right-trimmed (leading
spaces kept) in the file's code page, or ISO-8859-1 for menu and page files;
``L`` -> boolean. Fields a table needs but a file lacks are null; fields a
table does not name are kept as text in ``_extra`` for raw export.

A file whose bytes do not hold every record its header declares yields no
rows and is listed by ``landing_file_inventory`` with ``complete = false``.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import DBF_REQUIRED, POS_FILE_STEMS

# dBase language driver IDs (header byte 29) and the codec each declares.
CODE_PAGES = {
    0x01: "cp437", 0x02: "cp850", 0x03: "cp1252", 0x04: "mac_roman", 0x57: "cp1252",
    0x64: "cp852", 0x65: "cp866", 0x66: "cp865", 0x67: "cp861", 0x6A: "cp737",
    0x6B: "cp857", 0x7D: "cp1255", 0x7E: "cp1256", 0xC8: "cp1250", 0xC9: "cp1251",
    0xCA: "cp1254", 0xCB: "cp1253",
}
LATIN1 = "latin-1"
# Tables whose text is always read as ISO-8859-1, whatever the header declares.
LATIN1_TABLES = ("menu_items", "menu_pages")

CHUNK = 65536

PATH_PARTS = {
    "Branch": r"Branch=([^/]+)/",
    "upload_date": r"upload_date=([0-9]{4}-[0-9]{2}-[0-9]{2})",
    "period": r"period=([0-9]{4}-[0-9]{2}-[0-9]{2})",
}
FILE_RE = r"/([^/]+?)([0-9]{4})?\.[dD][bB][fF]$"


class DbfLayoutError(ValueError):
    """The bytes do not form a complete dBase III file."""


def parse_header(buf: bytes):
    """(declared records, header length, record length, code page, fields).

    ``fields`` lists (name, type, offset, length, decimals); offsets count from
    the start of a record, after its deletion flag.
    """
    if len(buf) < 32:
        raise DbfLayoutError("shorter than a dBase header")
    nrec, hlen, rlen = struct.unpack_from("<IHH", buf, 4)
    fields, pos, off = [], 32, 1
    while pos + 32 <= min(len(buf), max(hlen, 33)) and buf[pos] != 0x0D:
        d = buf[pos:pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip().upper()
        fields.append((name, chr(d[11]).upper(), off, d[16], d[17]))
        off += d[16]
        pos += 32
    return nrec, hlen, rlen, buf[29], fields


def is_complete(buf: bytes) -> bool:
    try:
        nrec, hlen, rlen, _, _ = parse_header(buf)
    except DbfLayoutError:
        return False
    return hlen >= 33 and len(buf) >= hlen + nrec * rlen


def _strings(raw: np.ndarray, width: int, encoding: str | None) -> pa.Array:
    fixed = np.ascontiguousarray(raw).view(f"S{width}").ravel()
    if encoding is None:
        text = np.char.decode(fixed, "ascii", "replace")
    else:
        text = np.char.decode(fixed, encoding, "replace")
    return pa.array(text.astype(object), pa.string())


def _convert(raw: np.ndarray, ftype: str, width: int, dec: int, target: pa.DataType, encoding: str):
    if ftype == "C" or ftype not in "NFDL":
        s = _strings(raw, width, encoding)
        s = pc.utf8_rtrim(s, characters=" ")
        return s if pa.types.is_string(target) else pc.cast(_blank_null(s), target, safe=False)
    s = pc.utf8_trim_whitespace(_strings(raw, width, None))
    s = _blank_null(s)
    if ftype in "NF":
        # a number too wide for its field is stored as asterisks
        s = pc.if_else(pc.match_substring_regex(s, r"^\*+$"), pa.scalar(None, pa.string()), s)
        if pa.types.is_string(target):
            return s
        if pa.types.is_decimal(target):
            d = pc.cast(s, pa.decimal128(38, max(dec, 0)))
            return pc.cast(pc.round(d, target.scale), target) if dec > target.scale else pc.cast(d, target)
        if dec > 0:
            return pc.cast(pc.cast(s, pa.decimal128(38, dec)), target, safe=False)
        return pc.cast(s, target)
    if ftype == "D":
        ts = pc.strptime(s, format="%Y%m%d", unit="s", error_is_null=True)
        d = pc.cast(ts, pa.date32())
        return d if pa.types.is_date(target) else pc.cast(d, target)
    if ftype == "L":
        up = pc.utf8_upper(s)
        b = pc.if_else(pc.is_in(up, pa.array(["T", "Y"])), True,
                       pc.if_else(pc.is_in(up, pa.array(["F", "N"])), False, None))
        return b if pa.types.is_boolean(target) else pc.cast(b, target)
    raise DbfLayoutError(f"unsupported field type {ftype}")


def _blank_null(s: pa.Array) -> pa.Array:
    return pc.if_else(pc.equal(s, ""), pa.scalar(None, pa.string()), s)


def decode_block(block: np.ndarray, start: int, fields: list, wanted: list[tuple[str, pa.DataType]], encoding: str,
                 keep_extra: bool = True):
    """(recno, {field: array}, extra) of the non-deleted ones among records ``start`` and following."""
    by_name = {f[0]: f for f in fields}
    wanted_names = {n for n, _ in wanted}
    live = block[:, 0] != ord("*")
    rows = block[live]
    recno = np.arange(start, start + block.shape[0], dtype=np.int64)[live]
    n = rows.shape[0]
    cols = {}
    for name, target in wanted:
        f = by_name.get(name)
        if f is None:
            cols[name] = pa.nulls(n, target)
            continue
        _, ftype, off, width, dec = f
        cols[name] = _convert(rows[:, off:off + width], ftype, width, dec, target, encoding)
    if not keep_extra:
        return recno, cols, None
    extras = [f for f in fields if f[0] not in wanted_names]
    k = len(extras)
    keys = pa.array([f[0] for f in extras] * n, pa.string())
    vals = [pc.utf8_rtrim(_strings(rows[:, f[2]:f[2] + f[3]], f[3], encoding), characters=" ") for f in extras]
    inter = pa.array(np.stack([v.to_numpy(zero_copy_only=False) for v in vals], axis=1).ravel() if k else [], pa.string())
    return recno, cols, pa.MapArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), keys, inter)


def decode_records(buf: bytes, wanted: list[tuple[str, pa.DataType]], encoding_override: str | None = None,
                   keep_extra: bool = True):
    """Yield (recno, {field: array}, extra) per chunk of non-deleted records."""
    nrec, hlen, rlen, cp, fields = parse_header(buf)
    if hlen < 33 or len(buf) < hlen + nrec * rlen:
        raise DbfLayoutError("file holds fewer records than its header declares")
    if nrec == 0 or rlen == 0:
        return
    recs = np.frombuffer(buf, dtype=np.uint8, count=nrec * rlen, offset=hlen).reshape(nrec, rlen)
    for start in range(0, nrec, CHUNK):
        yield decode_block(recs[start:start + CHUNK], start, fields, wanted,
                           encoding_override or CODE_PAGES.get(cp, LATIN1), keep_extra)


def decode_whole(buf: bytes, wanted: list[tuple[str, pa.DataType]], encoding_override: str | None = None) -> list:
    """All chunks of a file, or ``DbfLayoutError`` if any value of it cannot be read, so that no part of it is used."""
    try:
        return list(decode_records(buf, wanted, encoding_override))
    except (pa.ArrowException, ValueError) as bad:
        raise DbfLayoutError(f"a value cannot be read: {bad}") from bad


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    return pa.string()


def decoded_schema(table: str) -> T.StructType:
    fields = [T.StructField("path", T.StringType()), T.StructField("Branch", T.StringType()),
              T.StructField("period", T.DateType()), T.StructField("upload_date", T.DateType()),
              T.StructField("_recno", T.LongType())]
    fields += [T.StructField(n, t) for n, t in DBF_REQUIRED[table]]
    fields.append(T.StructField("_extra", T.MapType(T.StringType(), T.StringType())))
    return T.StructType(fields)


def _decoder(table: str, encoding_override: str | None):
    schema = decoded_schema(table)
    wanted = [(n, _arrow_type(t)) for n, t in DBF_REQUIRED[table]]
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) if f.name != "_extra"
                              else pa.field("_extra", pa.map_(pa.string(), pa.string()))
                              for f in schema.fields])

    def run(batches):
        for batch in batches:
            meta = [batch.column(c) for c in ("path", "Branch", "period", "upload_date")]
            contents = batch.column("content")
            for i in range(batch.num_rows):
                buf = contents[i].as_py()
                if buf is None:
                    continue
                try:
                    for recno, cols, extra in decode_whole(buf, wanted, encoding_override):
                        n = len(recno)
                        arrays = [pa.repeat(m[i], n) if n else pa.array([], m.type) for m in meta]
                        arrays.append(pa.array(recno, pa.int64()))
                        arrays += [cols[name] for name, _ in wanted]
                        arrays.append(extra)
                        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                except DbfLayoutError:
                    continue

    return run, schema


def with_landing_columns(df: DataFrame) -> DataFrame:
    """Add Branch, upload_date, period and table from the landing path."""
    p = F.col("path")
    stem = F.upper(F.regexp_extract(p, FILE_RE, 1))
    table = F.create_map(*[x for k, v in POS_FILE_STEMS.items() for x in (F.lit(v), F.lit(k))])[stem]
    return df.select(
        "*",
        F.regexp_extract(p, PATH_PARTS["Branch"], 1).alias("Branch"),
        F.to_date(F.regexp_extract(p, PATH_PARTS["upload_date"], 1)).alias("upload_date"),
        F.to_date(F.regexp_extract(p, PATH_PARTS["period"], 1)).alias("period"),
        stem.alias("file_table"), table.alias("table"))


def decode_table(listing: DataFrame, table: str, encoding: str | None = "auto") -> DataFrame:
    """Decode every file of one POS table in ``listing``.

    ``encoding="auto"`` reads menu and page files as ISO-8859-1 and the rest
    in their declared code page; ``None`` always uses the declared one; any
    other value is used for every file.
    """
    if encoding == "auto":
        encoding = LATIN1 if table in LATIN1_TABLES else None
    files = with_landing_columns(listing.select("path", "content")).where(F.col("table") == table)
    run, schema = _decoder(table, encoding)
    return files.select("path", "Branch", "period", "upload_date", "content").mapInArrow(run, schema)


def decode_all(listing: DataFrame, encoding: str | None = "auto") -> dict[str, DataFrame]:
    """All seven POS tables decoded from one listing, one DataFrame each (each
    reads the listing; to read the landed bytes once, stage ``decode_landing``)."""
    return {t: decode_table(listing, t, encoding) for t in POS_FILE_STEMS}


def _union_fields():
    seen = {}
    for table in POS_FILE_STEMS:
        for name, dtype in DBF_REQUIRED[table]:
            seen.setdefault(name, dtype)
    return list(seen.items())


def landing_schema() -> T.StructType:
    fields = [T.StructField("path", T.StringType()), T.StructField("Branch", T.StringType()),
              T.StructField("period", T.DateType()), T.StructField("upload_date", T.DateType()),
              T.StructField("table", T.StringType()), T.StructField("_recno", T.LongType())]
    fields += [T.StructField(n, t) for n, t in _union_fields()]
    fields.append(T.StructField("_extra", T.MapType(T.StringType(), T.StringType())))
    return T.StructType(fields)


def _landing_decoder(encoding_mode: str | None):
    schema = landing_schema()
    union = [(n, _arrow_type(t)) for n, t in _union_fields()]
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) if f.name != "_extra"
                              else pa.field("_extra", pa.map_(pa.string(), pa.string()))
                              for f in schema.fields])

    def run(batches):
        for batch in batches:
            meta = [batch.column(c) for c in ("path", "Branch", "period", "upload_date", "table")]
            contents = batch.column("content")
            for i in range(batch.num_rows):
                table = meta[4][i].as_py()
                buf = contents[i].as_py()
                if buf is None or table is None:
                    continue
                wanted = [(n, _arrow_type(t)) for n, t in DBF_REQUIRED[table]]
                enc = (LATIN1 if table in LATIN1_TABLES else None) if encoding_mode == "auto" else encoding_mode
                try:
                    for recno, cols, extra in decode_whole(buf, wanted, enc):
                        n = len(recno)
                        arrays = [pa.repeat(m[i], n) if n else pa.array([], m.type) for m in meta]
                        arrays.append(pa.array(recno, pa.int64()))
                        arrays += [cols[name] if name in cols else pa.nulls(n, t) for name, t in union]
                        arrays.append(extra)
                        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                except DbfLayoutError:
                    continue

    return run, schema


def decode_landing(listing: DataFrame, encoding: str | None = "auto") -> DataFrame:
    """Every POS file of the listing decoded in one pass over the landed bytes.

    Rows of all seven tables share one schema (the union of their fields) and
    carry ``table``; stage it with ``partitionBy("table")`` and read each
    table's folder with ``table_rows``.
    """
    files = with_landing_columns(listing.select("path", "content")).where(F.col("table").isNotNull())
    run, schema = _landing_decoder(encoding)
    return files.select("path", "Branch", "period", "upload_date", "table", "content").mapInArrow(run, schema)


def table_rows(decoded: DataFrame, table: str) -> DataFrame:
    """One table's rows and columns from ``decode_landing`` output (staged or not)."""
    return (decoded.where(F.col("table") == table)
            .select("path", "Branch", "period", "upload_date", "_recno",
                    *[n for n, _ in DBF_REQUIRED[table]], "_extra"))


# ---------------------------------------------------------------- inventory

INVENTORY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("declared_records", T.LongType()),
    T.StructField("deleted_records", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("code_page", T.IntegerType()),
])


def _inventory(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        out = {k: [] for k in INVENTORY_SCHEMA.fieldNames()}
        for i, path in enumerate(paths):
            buf = contents[i].as_py() or b""
            out["path"].append(path)
            try:
                nrec, hlen, rlen, cp, fields = parse_header(buf)
            except DbfLayoutError:
                out["fields"].append([])
                out["declared_records"].append(None)
                out["deleted_records"].append(None)
                out["complete"].append(False)
                out["code_page"].append(None)
                continue
            present = 0
            if rlen > 0 and len(buf) > hlen:
                present = min(nrec, (len(buf) - hlen) // rlen)
            deleted = 0
            if present:
                flags = np.frombuffer(buf, dtype=np.uint8, count=present * rlen, offset=hlen)[::rlen]
                deleted = int((flags == ord("*")).sum())
            out["fields"].append([f[0] for f in fields])
            out["declared_records"].append(nrec)
            out["deleted_records"].append(deleted)
            out["complete"].append(hlen >= 33 and len(buf) >= hlen + nrec * rlen)
            out["code_page"].append(cp)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("fields", pa.list_(pa.string())), ("declared_records", pa.int64()),
            ("deleted_records", pa.int64()), ("complete", pa.bool_()), ("code_page", pa.int32())]))


def landing_file_inventory(listing: DataFrame) -> DataFrame:
    """One row per landed file: table, field layout, record counts, completeness."""
    inv = listing.select("path", "content").mapInArrow(_inventory, INVENTORY_SCHEMA)
    meta = with_landing_columns(listing.select("path"))
    return (inv.join(meta, "path")
            .select("path", "Branch", "upload_date", "period", F.col("file_table").alias("table"),
                    "fields", "declared_records", "deleted_records", "complete", "code_page"))


def _unreadable(batches):
    """Landed files that the decoder leaves out."""
    for batch in batches:
        left_out = []
        for path, table, content in zip(*(batch.column(i) for i in range(3))):
            wanted = [(n, _arrow_type(t)) for n, t in DBF_REQUIRED.get(table.as_py(), [])]
            try:
                decode_whole(content.as_py() or b"", wanted)
            except DbfLayoutError:
                left_out.append(path.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(left_out, pa.string())], ["path"])


def undecodable_files(listing: DataFrame) -> DataFrame:
    """Files that cannot be decoded in full: cut short, empty, not dBase, or with a value that cannot be read."""
    files = with_landing_columns(listing.select("path", "content")).select("path", "table", "content")
    return landing_file_inventory(listing).join(files.mapInArrow(_unreadable, "path string"), "path", "left_semi")


def read_landing(spark, landing: str) -> DataFrame:
    """The binary file listing of a landing folder (every ``*.DBF`` below it)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.[dD][bB][fF]").load(landing))
