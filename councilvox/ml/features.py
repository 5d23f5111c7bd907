"""Fixed-length features of a chunk's audio.

Each chunk is framed (25 ms windows, 10 ms hop, Hann window), its power spectrum
is summed into equal-width frequency bands, and the log band energies are
summarised by their mean and standard deviation over frames. The computation is
vectorised NumPy inside an Arrow-batched pandas UDF, one chunk per row.
"""

from __future__ import annotations

import io
import wave

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import cap_arrow_batches, ship_package

N_BANDS = 32
FRAME_MS = 25
HOP_MS = 10
N_FEATURES = 2 * N_BANDS
# Two seconds of audio are about 64 KB. A worker holds a batch several times over, so it must stay small.
CHUNK_BATCH_BYTES = 4 * 1024 * 1024


def wav_features(data: bytes | None) -> list[float] | None:
    """``2 * N_BANDS`` values for one mono 16-bit WAV, or None when it does not decode."""
    if data is None:
        return None
    try:
        with wave.open(io.BytesIO(bytes(data))) as w:
            rate = w.getframerate()
            samples = np.frombuffer(w.readframes(w.getnframes()), dtype="<i2").astype(np.float64)
    except (wave.Error, EOFError):
        return None
    frame = max(16, rate * FRAME_MS // 1000)
    hop = max(8, rate * HOP_MS // 1000)
    if len(samples) < frame:
        samples = np.pad(samples, (0, frame - len(samples)))
    n_frames = 1 + (len(samples) - frame) // hop
    idx = np.arange(frame)[None, :] + hop * np.arange(n_frames)[:, None]
    frames = samples[idx] * np.hanning(frame)[None, :]
    power = np.abs(np.fft.rfft(frames, axis=1)) ** 2
    edges = np.linspace(0, power.shape[1], N_BANDS + 1).astype(int)
    bands = np.stack([power[:, a:max(b, a + 1)].sum(axis=1) for a, b in zip(edges[:-1], edges[1:])], axis=1)
    log_e = np.log(bands + 1.0)
    return np.concatenate([log_e.mean(axis=0), log_e.std(axis=0)]).tolist()


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features_udf(audio: pd.Series) -> pd.Series:
    return pd.Series([wav_features(a) for a in audio])


def extract_features(audio: Column) -> Column:
    """``array<double>`` features of a WAV binary column (null when it does not decode)."""
    ship_package()
    cap_arrow_batches(max_bytes=CHUNK_BATCH_BYTES)
    return _features_udf(audio)
