-- uses: typed_members, flagged_members, repaired_members, prepared_members, active_headcount
-- The written and re-read active headcount equals the active headcount.
SELECT * FROM active_headcount
