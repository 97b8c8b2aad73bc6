-- uses: donor_programmes, present_donors
-- Every programme's members with their own giving features.
SELECT donor_id, cell_id, programme, donors.chapter, p.income, p.minramnt, p.lastgift, p.cardprom, p.numprm12
FROM donor_programmes JOIN donors USING (donor_id) JOIN present_donors p USING (donor_id)
