-- uses: cohort_payback
SELECT * FROM cohort_payback
