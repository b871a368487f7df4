"""Serialize named NumPy arrays to a compact binary value, so that one row can hold a block of small records."""

import pickle
from types import SimpleNamespace

import numpy as np
import pyarrow as pa


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits, then byte-shuffle and compress each array."""
    fields = {}
    for name, values in arrays.items():
        values = downcast = np.asarray(values)
        if values.dtype.kind == "i" and values.min(initial=0) == 0:
            downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
        byte_planes = (
            downcast.ravel().view(np.uint8).reshape(-1, downcast.itemsize).T.flatten()
        )
        compressed = pa.compress(byte_planes, "zstd", asbytes=True)
        fields[name] = (
            values.dtype.str,
            downcast.dtype.str,
            values.shape,
            len(byte_planes),
            compressed,
        )
    return pickle.dumps(fields)


def deserialize_arrays(payload: bytes) -> SimpleNamespace:
    arrays = {}
    for name, (
        original_dtype,
        stored_dtype,
        shape,
        n_bytes,
        compressed,
    ) in pickle.loads(payload).items():
        byte_planes = np.frombuffer(
            pa.decompress(compressed, n_bytes, "zstd", asbytes=True), np.uint8
        )
        values = np.stack(
            byte_planes.reshape(np.dtype(stored_dtype).itemsize, -1), axis=1
        ).view(stored_dtype)
        arrays[name] = values.astype(original_dtype, copy=False).reshape(shape)
    return SimpleNamespace(**arrays)
