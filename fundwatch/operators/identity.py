"""Group tax ids that are linked by shared account codes.

Retired codes were reassigned, so identity conflicts are transitive and must be resolved per group.
The groups are the connected components of the graph that links tax ids with a common code.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from fundwatch.components import find_connected_components
from fundwatch.functions.codes import strip_check_digit
from fundwatch.relational import lookup


def fund_identity_groups(accounts: DataFrame) -> DataFrame:
    """Return ``tax_id, group_id, group_size`` per tax id; a group's id is its smallest tax id."""
    valid_accounts = accounts.filter(col("tax_id").isNotNull())
    components = find_connected_components(_shared_code_links(valid_accounts))
    members = components.select(col("high").alias("tax_id"), "low")
    sizes = components.groupBy(col("low").alias("group_id")).agg(
        count("*").alias("others")
    )
    assignments = (
        valid_accounts.select("tax_id")
        .distinct()
        .join(members, "tax_id", "left")
        .select("tax_id", coalesce("low", "tax_id").alias("group_id"))
    )
    return lookup(assignments, sizes, "group_id", "left").select(
        "tax_id", "group_id", (zeroifnull("others") + 1).alias("group_size")
    )


def _shared_code_links(accounts: DataFrame) -> DataFrame:
    """Link each tax id to the smallest tax id sharing its code, avoiding all-pairs edges."""
    account_codes = accounts.select(
        "tax_id", strip_check_digit(col("account_code")).alias("code")
    )
    shared_codes = (
        account_codes.groupBy("code")
        .agg(F.min("tax_id").alias("low"), F.max("tax_id").alias("highest"))
        .filter(col("low") < col("highest"))
    )
    edges = lookup(account_codes, shared_codes, "code").select(
        col("tax_id").alias("high"), "low"
    )
    return edges.filter(col("high") > col("low")).distinct()
