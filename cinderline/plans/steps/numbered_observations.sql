-- Each observation's place in the source's order.
SELECT row_number() OVER (ORDER BY src_pos) AS row_no, src_pos FROM observations
