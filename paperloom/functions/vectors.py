"""Column expressions over vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_WIDTH = 64


def is_valid_vector(vector_col: str, dim: int = EMBEDDING_WIDTH) -> Column:
    """Check that the named column has exactly ``dim`` finite values, not all zero. Never returns null.

    NaN sorts above infinity, and ``array_contains`` returns null when an array with nulls has no match,
    so the check needs no lambda and remains eligible for codegen.
    """
    return F.expr(f"""coalesce(
        size({vector_col}) = {dim}
        AND array_max({vector_col}) < float('inf')
        AND NOT array_contains({vector_col}, float('-inf'))
        AND (array_max({vector_col}) != 0 OR array_min({vector_col}) != 0),
        false)""")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity, or 0 if either vector is zero."""
    norm_product = F.sqrt(dot(left, left) * dot(right, right))
    return F.coalesce(F.try_divide(dot(left, right), norm_product), F.lit(0.0))


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit L2 norm in double precision. A zero vector stays zero."""

    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            vector,
            lambda x: F.when(squared_norm > 0, x / F.sqrt(squared_norm)).otherwise(0.0),
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x, divide_by_norm
    )


def vector_sum(vector_col: str, dim: int) -> Column:
    """Sum the named column element-wise across rows, with partial aggregation before the shuffle."""
    return F.expr(
        "array({})".format(", ".join(f"sum({vector_col}[{i}])" for i in range(dim)))
    )
