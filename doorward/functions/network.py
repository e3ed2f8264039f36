"""Strict parsing and validation of IPv4 addresses, CIDR ranges and ports. Malformed text parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PORT = 65_535

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX_GROUP = r"[0-9A-Fa-f]{0,4}"
_PREFIX_LENGTH = r"(?:3[0-2]|[12]?[0-9])"


def is_valid_port(port: str = "port") -> Column:
    return F.col(port).between(1, MAX_PORT)


def is_ipv4(text: Column) -> Column:
    """Check for a dotted-decimal IPv4 address: four octets from 0 to 255, without leading zeros or padding."""
    return text.rlike(rf"\A{_ADDRESS}\z")


def looks_like_ip_address(text: Column) -> Column:
    """Check for an IPv4 address or IPv6-style colon-separated hexadecimal groups."""
    return text.rlike(rf"\A(?:{_ADDRESS}|{_HEX_GROUP}(?::{_HEX_GROUP}){{2,7}})\z")


def ipv4_to_long(text: Column) -> Column:
    """Convert an IPv4 address to an integer in [0, 2^32)."""
    address = F.lit(0)
    for octet_index in range(1, 5):
        address = address * 256 + F.split_part(
            text, F.lit("."), F.lit(octet_index)
        ).try_cast("bigint")
    return F.when(is_ipv4(text), address)


def subnet_of(text: Column) -> Column:
    """Return the address's /24 subnet in CIDR notation, e.g. ``10.0.7.0/24``."""
    return F.when(
        is_ipv4(text), F.concat(F.substring_index(text, ".", 3), F.lit(".0/24"))
    )


def network_bits(address: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric address."""
    return F.call_function("shiftright", address, 32 - prefix_length)


def first_address(network: Column, prefix_length: Column) -> Column:
    """Return the lowest numeric address whose leading ``prefix_length`` bits equal ``network``."""
    return F.call_function("shiftleft", network, 32 - prefix_length)


def parse_cidr(text: Column) -> Column:
    """Parse a CIDR range into a struct of prefix ``length`` and ``network`` bits, ignoring host bits."""
    prefix_length = F.substring_index(text, "/", -1).try_cast("int")
    network = network_bits(ipv4_to_long(F.substring_index(text, "/", 1)), prefix_length)
    return F.when(
        text.rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z"),
        F.struct(prefix_length.alias("length"), network.alias("network")),
    )


def format_cidr(network: Column, prefix_length: Column) -> Column:
    """Format a network prefix in CIDR notation, e.g. ``10.0.7.128/25``."""
    octets = [
        F.shiftright(first_address(network, prefix_length), shift).bitwiseAND(255)
        for shift in (24, 16, 8, 0)
    ]
    return F.format_string("%d.%d.%d.%d/%d", *octets, prefix_length)
