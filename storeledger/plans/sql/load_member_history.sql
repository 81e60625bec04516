-- uses: member_history
SELECT * FROM member_history
