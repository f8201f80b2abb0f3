from cabpulse.cli import main

main()
