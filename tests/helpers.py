"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import struct
from datetime import datetime

import numpy as np


def wav_bytes(samples, rate: int = 16000, channels: int = 1, bits: int = 16, fmt: int = 1,
              declared: int | None = None) -> bytes:
    """A RIFF WAVE file; ``declared`` overrides the data chunk's size field."""
    data = np.asarray(samples, dtype="<i2").tobytes() if bits == 16 else bytes(samples)
    size = len(data) if declared is None else declared
    block = channels * bits // 8
    return (struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(data), b"WAVE", b"fmt ", 16, fmt, channels,
                        rate, rate * block, block, bits, b"data", size) + data)


def tone(freq: float, ms: int, rate: int = 16000, amp: int = 8000, seed: int = 0) -> np.ndarray:
    t = np.arange(rate * ms // 1000) / rate
    noise = np.random.default_rng(seed).normal(0, 300, len(t))
    return (amp * np.sin(2 * np.pi * freq * t) + noise).astype(np.int16)


T0 = datetime(2020, 1, 1)
