"""Read and write OGC well-known binary (WKB). These expressions require :func:`featurequery.kernels.register`."""

from featurequery.functions import geometry


def read(data: str) -> str:
    """Parse two-dimensional WKB in either byte order; null for any other input."""
    return geometry.from_members(f"fq_read_wkb({data})")


def write(shape: str) -> str:
    """Serialize to little-endian WKB, preserving members, rings and coordinates. An empty Point is two NaNs."""
    return f"fq_write_wkb({shape})"
