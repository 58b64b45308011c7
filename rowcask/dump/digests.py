"""Order-independent digests for detecting changes to a set of tuples.

``checksum`` is the sum of the tuples' CRC-32 values, which any tool can recompute. Because CRC is
linear, similar changes to two rows can cancel out in that sum. ``fingerprint``, the XOR of the
tuples' 64-bit xxHash values, detects those cases.
"""

# Partial aggregates over the ``tuple_text`` column, covering at most one file.
TUPLE_AGGREGATES = {
    "n_rows": "count(*)",
    "n_bytes": "sum(octet_length(tuple_text))",
    "checksum": "sum(crc32(tuple_text))",
    "fingerprint": "bit_xor(xxhash64(tuple_text))",
}

# Merge the partial aggregates. The checksum is decimal because a huge chunk would overflow bigint.
PART_AGGREGATES = {
    "n_rows": "sum(n_rows)",
    "n_bytes": "sum(n_bytes)",
    "checksum": "sum(CAST(checksum AS decimal(38, 0)))",
    "fingerprint": "bit_xor(fingerprint)",
}

TUPLE_DIGEST_EXPRS = tuple(
    f"{expr} AS {name}" for name, expr in TUPLE_AGGREGATES.items()
)
PART_DIGEST_EXPRS = tuple(f"{expr} AS {name}" for name, expr in PART_AGGREGATES.items())

# Aggregates over all records in a file, including its settings, comments and separators.
RECORD_AGGREGATES = {
    "file_size": "max(file_size)",
    "n_records": "count(*)",
    "hash_sum": "sum(CAST(record_hash AS decimal(28, 0)))",
}

# Merge the record aggregates into a file-level digest.
FILE_DIGEST_EXPR = (
    "struct(max(file_size) AS n_bytes, sum(n_records) AS n_statements, sum(hash_sum) AS hash_sum) "
    "AS digest"
)
