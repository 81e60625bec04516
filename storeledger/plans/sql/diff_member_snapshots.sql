-- uses: member_diff
SELECT from_date, to_date, card_no, change FROM member_diff
