"""Reference AES-256-CBC (FIPS 197) with PKCS7 padding, used to verify Spark's output independently."""

from functools import cache


@cache
def _gf_multiply(a: int, b: int) -> int:
    return b and (a if b & 1 else 0) ^ _gf_multiply(
        (a << 1) ^ (0x11B if a & 0x80 else 0), b >> 1
    )


def _substitute(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    product = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (product ^ product >> 8 ^ 0x63) & 0xFF


_SBOX = bytes(map(_substitute, range(256)))
_INV_SBOX = bytes(map(_SBOX.index, range(256)))
_GF_PRODUCTS = {
    factor: bytes(_gf_multiply(byte, factor) for byte in range(256))
    for factor in (1, 2, 3, 9, 11, 13, 14)
}


def encrypt(key: bytes, iv: bytes, plaintext: bytes) -> bytes:
    pad_len = 16 - len(plaintext) % 16
    blocks = [iv]
    first_key, *round_keys, last_key = _expand_key(key)
    for block in _split_blocks(plaintext + bytes([pad_len]) * pad_len):
        state = _xor(_xor(block, blocks[-1]), first_key)
        for round_key in round_keys:
            state = _xor(
                _mix_columns(_shift_rows(state.translate(_SBOX), 5), (2, 3, 1, 1)),
                round_key,
            )
        blocks.append(_xor(_shift_rows(state.translate(_SBOX), 5), last_key))
    return b"".join(blocks[1:])


def decrypt(key: bytes, iv: bytes, ciphertext: bytes) -> bytes | None:
    """Return the decrypted plaintext, or ``None`` if the PKCS7 padding is invalid."""
    plaintext = b""
    first_key, *round_keys, last_key = _expand_key(key)
    for previous_block, block in zip(
        _split_blocks(iv + ciphertext), _split_blocks(ciphertext)
    ):
        state = _shift_rows(_xor(block, last_key), 13).translate(_INV_SBOX)
        for round_key in reversed(round_keys):
            state = _shift_rows(
                _mix_columns(_xor(state, round_key), (14, 11, 13, 9)), 13
            ).translate(_INV_SBOX)
        plaintext += _xor(_xor(state, first_key), previous_block)
    pad_len = plaintext[-1]
    return (
        plaintext[:-pad_len]
        if 1 <= pad_len <= 16 and plaintext.endswith(bytes([pad_len]) * pad_len)
        else None
    )


@cache
def _expand_key(key: bytes) -> list[bytes]:
    while len(key) < 240:
        word = key[-4:]
        if len(key) % 32 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX),
                bytes([1 << len(key) // 32 - 1, 0, 0, 0]),
            )
        elif len(key) % 32 == 16:
            word = word.translate(_SBOX)
        key += _xor(key[-32:-28], word)
    return _split_blocks(key)


def _split_blocks(data: bytes) -> list[bytes]:
    return [data[start : start + 16] for start in range(0, len(data), 16)]


def _xor(a: bytes, b: bytes) -> bytes:
    return (int.from_bytes(a) ^ int.from_bytes(b)).to_bytes(len(a))


def _shift_rows(state: bytes, stride: int) -> bytes:
    return (state * stride)[::stride]


def _mix_columns(state: bytes, factors: tuple[int, ...]) -> bytes:
    mixed = bytes(16)
    for shift, factor in enumerate(factors):
        rotated = b"".join(
            state[start + shift : start + 4] + state[start : start + shift]
            for start in (0, 4, 8, 12)
        )
        mixed = _xor(mixed, rotated.translate(_GF_PRODUCTS[factor]))
    return mixed
