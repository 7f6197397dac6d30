"""PNG decoding to RGB and encoding from RGB, as NumPy helpers that run inside Arrow tasks.

Decoding works on many files at once: files that share a scanline shape are unfiltered together, one
pixel column at a time across all of them, so the Python loop count depends on the image width, not on the
number of images.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths the PNG standard allows for each colour type.
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 interlace passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class _Header:
    __slots__ = ("width", "height", "depth", "ctype", "interlace", "palette", "idat")

    def __init__(self):
        self.palette = None
        self.idat = []


def _parse(data: bytes) -> _Header | None:
    """Walk the chunks; None unless the signature, IHDR and every complete chunk's CRC are valid."""
    if data is None or len(data) < 33 or not data.startswith(PNG_SIGNATURE):
        return None
    hdr = _Header()
    pos = 8
    seen_ihdr = False
    while pos + 8 <= len(data):
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            break
        body = data[pos + 8:end]
        crc = struct.unpack(">I", data[end:end + 4])[0]
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            return None
        if not seen_ihdr:
            if ctype != b"IHDR" or length != 13:
                return None
            w, h, depth, ct, comp, filt, inter = struct.unpack(">IIBBBBB", body)
            if w == 0 or h == 0 or ct not in _CHANNELS or depth not in _DEPTHS[ct]:
                return None
            if comp != 0 or filt != 0 or inter not in (0, 1):
                return None
            hdr.width, hdr.height, hdr.depth, hdr.ctype, hdr.interlace = w, h, depth, ct, inter
            seen_ihdr = True
        elif ctype == b"PLTE":
            if length % 3 or length == 0:
                return None
            hdr.palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            hdr.idat.append(body)
        elif ctype == b"IEND":
            break
        pos = end + 4
    if not seen_ihdr or not hdr.idat:
        return None
    if hdr.ctype == 3 and hdr.palette is None:
        return None
    return hdr


def _inflate(hdr: _Header) -> bytes | None:
    d = zlib.decompressobj()
    try:
        raw = d.decompress(b"".join(hdr.idat))
    except zlib.error:
        return None
    if not d.eof:
        return None
    return raw


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray | None:
    """Undo PNG scanline filters for ``n`` images at once.

    ``rows`` has shape (n, h, 1 + stride): a filter byte then the filtered bytes of each scanline.
    Returns (n, h, stride) uint8, or None when a filter byte is not 0-4.
    """
    n, h, s1 = rows.shape
    stride = s1 - 1
    ftype = rows[:, :, 0]
    if (ftype > 4).any():
        return None
    data = rows[:, :, 1:].astype(np.int32)
    out = np.empty((n, h, stride), np.int32)
    prev = np.zeros((n, stride), np.int32)
    zero = np.zeros((n, bpp), np.int32)
    for y in range(h):
        f = ftype[:, y]
        cur = data[:, y]
        row = cur.copy()
        up = f == 2
        if up.any():
            row[up] = (cur[up] + prev[up]) & 255
        seq = (f == 1) | (f == 3) | (f == 4)
        if seq.any():
            idx = np.nonzero(seq)[0]
            c_all, p_all, ff = cur[idx], prev[idx], f[idx][:, None]
            r = np.empty_like(c_all)
            z = zero[: len(idx)]
            for x0 in range(0, stride, bpp):
                x1 = min(x0 + bpp, stride)
                w = x1 - x0
                b = p_all[:, x0:x1]
                if x0 == 0:
                    a = z[:, :w]
                    c = z[:, :w]
                else:
                    a = r[:, x0 - bpp:x0 - bpp + w]
                    c = p_all[:, x0 - bpp:x0 - bpp + w]
                pa = np.abs(b - c)
                pb = np.abs(a - c)
                pc = np.abs(a + b - 2 * c)
                paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
                pred = np.where(ff == 1, a, np.where(ff == 3, (a + b) >> 1, paeth))
                r[:, x0:x1] = (c_all[:, x0:x1] + pred) & 255
            row[idx] = r
        out[:, y] = row
        prev = row
    return out.astype(np.uint8)


def _samples(unfiltered: np.ndarray, hdr: _Header, w: int) -> np.ndarray:
    """(n, h, stride) bytes -> (n, h, w, channels) samples as 8-bit values."""
    n, h, _ = unfiltered.shape
    ch = _CHANNELS[hdr.ctype]
    if hdr.depth == 8:
        return unfiltered[:, :, : w * ch].reshape(n, h, w, ch)
    if hdr.depth == 16:
        return unfiltered[:, :, : w * ch * 2].reshape(n, h, w, ch, 2)[..., 0]
    bits = np.unpackbits(unfiltered, axis=2)
    per = hdr.depth
    vals = bits[:, :, : w * per].reshape(n, h, w, per)
    weights = (1 << np.arange(per - 1, -1, -1)).astype(np.uint8)
    idx = (vals * weights).sum(axis=3).astype(np.uint8)
    if hdr.ctype == 0:
        idx = (idx.astype(np.int32) * 255 // ((1 << per) - 1)).astype(np.uint8)
    return idx.reshape(n, h, w, 1)


def _to_rgb(samples: np.ndarray, hdr: _Header) -> np.ndarray:
    """(n, h, w, ch) samples -> (n, h, w, 3) RGB; grey repeats, alpha is dropped, palettes expand."""
    ct = hdr.ctype
    if ct == 2:
        return samples
    if ct == 6:
        return samples[..., :3]
    if ct in (0, 4):
        return np.repeat(samples[..., :1], 3, axis=-1)
    pal = np.zeros((256, 3), np.uint8)
    pal[: len(hdr.palette)] = hdr.palette[:256]
    return pal[samples[..., 0]]


def _bpp(hdr: _Header) -> int:
    return max(1, _CHANNELS[hdr.ctype] * hdr.depth // 8)


def _stride(hdr: _Header, w: int) -> int:
    return (w * _CHANNELS[hdr.ctype] * hdr.depth + 7) // 8


def _decode_interlaced(hdr: _Header, raw: bytes) -> np.ndarray | None:
    W, H = hdr.width, hdr.height
    rgb = np.zeros((H, W, 3), np.uint8)
    pos = 0
    buf = np.frombuffer(raw, np.uint8)
    for x0, y0, dx, dy in _ADAM7:
        pw = (W - x0 + dx - 1) // dx if W > x0 else 0
        ph = (H - y0 + dy - 1) // dy if H > y0 else 0
        if pw == 0 or ph == 0:
            continue
        s = _stride(hdr, pw)
        size = ph * (s + 1)
        if pos + size > len(buf):
            return None
        un = _unfilter(buf[pos:pos + size].reshape(1, ph, s + 1), _bpp(hdr))
        if un is None:
            return None
        rgb[y0::dy, x0::dx] = _to_rgb(_samples(un, hdr, pw), hdr)[0]
        pos += size
    return rgb


def decode_many(contents: list) -> list:
    """Decode a list of PNG byte strings to ``(height, width, rgb)`` or None for each.

    ``rgb`` is a flat uint8 array of length height*width*3 in row-major RGB order.  A file decodes only
    when its signature, header and chunk CRCs are valid and its image data inflate completely.
    """
    results: list = [None] * len(contents)
    groups: dict = {}
    for i, data in enumerate(contents):
        hdr = _parse(data) if data else None
        if hdr is None:
            continue
        raw = _inflate(hdr)
        if raw is None:
            continue
        if hdr.interlace:
            rgb = _decode_interlaced(hdr, raw)
            if rgb is not None:
                results[i] = (hdr.height, hdr.width, rgb.reshape(-1))
            continue
        s = _stride(hdr, hdr.width)
        need = hdr.height * (s + 1)
        if len(raw) < need:
            continue
        key = (hdr.width, hdr.height, hdr.depth, hdr.ctype)
        groups.setdefault(key, []).append((i, hdr, raw[:need]))
    for (w, h, _, _), members in groups.items():
        hdr0 = members[0][1]
        s = _stride(hdr0, w)
        stack = np.frombuffer(b"".join(m[2] for m in members), np.uint8).reshape(len(members), h, s + 1)
        bad = (stack[:, :, 0] > 4).any(axis=1)
        ok = np.nonzero(~bad)[0]
        if len(ok) == 0:
            continue
        un = _unfilter(stack[ok], _bpp(hdr0))
        samples = _samples(un, hdr0, w)
        for j, k in enumerate(ok):
            idx, hdr, _ = members[k]
            rgb = _to_rgb(samples[j:j + 1], hdr)[0]
            results[idx] = (h, w, np.ascontiguousarray(rgb).reshape(-1))
    return results


def decode(data: bytes):
    """Decode one PNG; see :func:`decode_many`."""
    return decode_many([data])[0]


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_rgb(height: int, width: int, rgb) -> bytes:
    """Encode row-major 8-bit RGB values as a PNG (colour type 2, no interlace, filter 0 per row)."""
    arr = np.asarray(rgb)
    if arr.size != height * width * 3:
        raise ValueError(f"pixel count {arr.size} does not match {height}x{width}x3")
    if arr.size and (arr.min() < 0 or arr.max() > 255):
        raise ValueError("pixel values must lie in 0-255")
    rows = arr.astype(np.uint8).reshape(height, width * 3)
    raw = np.concatenate([np.zeros((height, 1), np.uint8), rows], axis=1).tobytes()
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw, 6)) + _chunk(b"IEND", b"")
