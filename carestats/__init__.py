"""carestats: actuarial inputs for a health-insurance model, as Spark jobs.

The library reads four raw extracts of an insurer (members, chronic-illness
agreements, claim lines and drug deliveries), types and cleans them, repairs
implausible values, joins them, and computes the result tables an actuarial
projection model needs: headcounts and mean incomes by age and sex, activity
density, child sex ratio, chronic-illness prevalence, income distributions and
consumption matrices and frequencies by demographic cell.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions; the caller triggers one action per result table.
"""

INVENTORY_YEAR = 2023
"""Default inventory year of the jobs; every operator takes it as a parameter."""
