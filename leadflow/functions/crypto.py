"""Column expressions for tokens, encrypted client ids and request ids."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    concat,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substr,
    substring,
    translate,
    try_aes_decrypt,
    try_to_binary,
    unbase64,
    unhex,
    when,
)

_KEY_BYTES = 32
_BLOCK_BYTES = 16

# A client id is "<IV>:<ciphertext>" in padded Base64; the 16-byte IV encodes to 24 characters.
_IV_CHARACTERS = 24
_CLIENT_ID_PATTERN = r"\A[A-Za-z0-9+/]{22}==:[A-Za-z0-9+/]{22,}+={0,2}\z"


def generate_token(ip: Column, client_timestamp: Column) -> Column:
    """Return the Base64-encoded SHA-256 digest of ``<ip>-<timestamp>``.

    The hash uses no secret, so anyone who knows both inputs can compute the token.
    """
    return base64(unhex(sha2(concat(ip, lit("-"), client_timestamp), 256)))


def client_key(ip: Column) -> Column:
    """Build the lookup key for a client's token."""
    return concat(lit("fbsl-"), ip, lit("-token"))


def decrypt_client_id(header: Column, key: bytes) -> Column:
    """Decrypt a client id to bytes (AES-256-CBC, PKCS7). Return null if it is malformed or decryption fails."""
    # Spark's Base64 decoder ignores invalid characters and missing padding, so validate the format first.
    is_well_formed = header.rlike(_CLIENT_ID_PATTERN) & (length(header) % 4 == 1)
    ciphertext = unbase64(substr(header, lit(_IV_CHARACTERS + 2)))
    return when(
        is_well_formed,
        try_aes_decrypt(concat(_extract_iv(header), ciphertext), *_cipher_args(key)),
    )


def reencrypt_client_id(header: Column, old_key: bytes, new_key: bytes) -> Column:
    """Re-encrypt a client id with ``new_key``, reusing its IV. Return null if ``old_key`` cannot decrypt it."""
    iv_and_ciphertext = aes_encrypt(
        decrypt_client_id(header, old_key), *_cipher_args(new_key), _extract_iv(header)
    )
    ciphertext = base64(substr(iv_and_ciphertext, lit(_BLOCK_BYTES + 1)))
    return concat(
        substring(header, 1, _IV_CHARACTERS + 1), replace(ciphertext, lit("\r\n"))
    )


def name_based_uuid(namespace: uuid.UUID, name: Column) -> Column:
    """Return the lowercase version 5 UUID of ``name`` (RFC 9562)."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return regexp_replace(
        overlay(digest, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "$1-$2-5$3-$4-$5",
    )


def _extract_iv(header: Column) -> Column:
    return try_to_binary(substring(header, 1, _IV_CHARACTERS), lit("base64"))


def _cipher_args(key: bytes) -> tuple[Column, Column, Column]:
    if len(key) != _KEY_BYTES:
        raise ValueError(f"the key must have {_KEY_BYTES} bytes, not {len(key)}")
    return lit(key), lit("CBC"), lit("PKCS")
